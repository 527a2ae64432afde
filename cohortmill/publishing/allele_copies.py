"""Estimate mutation multiplicity: the number of mutant copies of a locus per tumour cell.

A sample with purity ``p`` and tumour copy number ``c`` averages ``p * c + (1 - p) * 2`` copies per
cell. Multiplying by the variant allele fraction and dividing by ``p`` gives the mutant copies per
tumour cell. Rounding and clamping to 1..c gives the expected number of mutant copies, and the ratio
of the unrounded value to that number is the cancer cell fraction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import DOUBLE, INT
from cohortmill.operators.covering import with_min_covering_value
from cohortmill.operators.lookup import Lookup

NORMAL_COPIES = 2
CLONAL_CELL_FRACTION = 0.8

# SQL expression on mutation rows: the tumour variant allele fraction, or null if undefined.
ALLELE_FRACTION = """CASE WHEN t_alt_count >= 0 AND t_ref_count >= 0
    THEN try_divide(t_alt_count, bigint(t_alt_count) + t_ref_count) END"""
# All mutation call columns that this module reads.
CALL_COLUMNS = (
    "stage_meta_id",
    "sample_id",
    "sample_key",
    "chromosome",
    "start_position",
    "t_alt_count",
    "t_ref_count",
    "other",
)


def reported_ascn_entries() -> Column:
    """Filter a call's ``other`` map to the entries from its source file's ``ASCN.*`` columns."""
    return F.map_filter("other", lambda key, _: key.startswith("ascn_"))


def get_sample_purities(samples: DataFrame, sample_values: DataFrame) -> DataFrame:
    """Return ``sample_key, purity`` from PURITY in the change set that introduced each sample.

    Values outside (0, 1] are ignored. The highest is used, as it implies the fewest mutant copies.
    """
    return (
        sample_values.where("attr_id = 'PURITY'")
        .withColumn("purity", DOUBLE.parse("attr_value"))
        .where("purity > 0 AND purity <= 1")
        .groupBy("internal_id", "change_set_id")
        .agg(F.max("purity").alias("purity"))
        .join(samples, ["internal_id", "change_set_id"], "left_semi")
        .selectExpr("internal_id AS sample_key", "purity")
    )


def with_allele_segment(calls: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``segment_total`` and ``segment_minor`` from the shortest valid segment covering a call.

    Segments are matched on descriptor, sample and chromosome. Ties on length are broken by the
    lowest total copy number, then by the lowest minor copy number, with nulls last.
    """
    valid_segments = segments.where(
        "coalesce(minor_copy_number, 0) BETWEEN 0 AND total_copy_number / 2"
    )
    sort_key = F.expr(
        """struct(try_subtract(loc_end, loc_start) AS length, total_copy_number,
            minor_copy_number IS NULL AS lacks_minor, minor_copy_number)"""
    )
    join_keys = ("stage_meta_id", "sample_id", "chromosome")
    annotated_calls = with_min_covering_value(
        calls,
        "start_position",
        valid_segments,
        ("loc_start", "loc_end"),
        join_keys,
        sort_key,
    )
    return annotated_calls.selectExpr(
        "* EXCEPT (cover)",
        "cover.total_copy_number AS segment_total",
        "cover.minor_copy_number AS segment_minor",
    )


def with_allele_copies(calls: DataFrame, purities: DataFrame) -> DataFrame:
    """Add the allele-specific copy number to mutation calls with a ``sample_key`` and a segment.

    ``total_source`` records the source of the total and minor copy numbers: ``reported`` in the
    ``ASCN.*`` columns of the mutation file, the call's ``segment``, or ``assumed`` diploid to allow
    an estimate. If none applies, the source and copy numbers are null. ``method`` records the
    source of the mutant copy number: ``reported``, ``estimated``, ``assumed_diploid``, or
    ``unknown`` if read counts or purity are missing.
    """

    def parse_reported(field: str) -> str:
        value_expr = INT.parse_sql(f"other['ascn_{field}']")
        return f"CASE WHEN {value_expr} >= 0 THEN {value_expr} END"

    inputs = (
        Lookup.of(purities)
        .join(calls, ["sample_key"], "left")
        .selectExpr(
            "*",
            f"{parse_reported('total_copy_number')} AS reported_total",
            f"{parse_reported('minor_copy_number')} AS reported_minor",
            f"{parse_reported('expected_alt_copies')} AS reported_alt",
            f"{ALLELE_FRACTION} AS allele_fraction",
        )
    )
    total_expr = f"coalesce(reported_total, segment_total, {NORMAL_COPIES})"
    per_cell_expr = f"allele_fraction * (purity * {total_expr} + (1 - purity) * {NORMAL_COPIES}) / purity"
    estimate_expr = "int(least(greatest(round(per_cell), 1), total_copy_number))"
    source_expr = """CASE
        WHEN reported_total IS NOT NULL THEN 'reported'
        WHEN segment_total IS NOT NULL THEN 'segment'
        WHEN per_cell IS NOT NULL THEN 'assumed'
    END"""
    method_expr = """CASE
        WHEN reported_alt IS NOT NULL THEN 'reported'
        WHEN per_cell IS NULL THEN 'unknown'
        WHEN total_source = 'assumed' THEN 'assumed_diploid'
        ELSE 'estimated'
    END"""
    ccf_expr = "try_divide(per_cell, expected_alt_copies)"
    return (
        inputs.selectExpr("*", f"{per_cell_expr} AS per_cell")
        .selectExpr("*", f"{source_expr} AS total_source")
        .selectExpr(
            "*",
            f"CASE WHEN total_source IS NOT NULL THEN {total_expr} END AS total_copy_number",
            "if(total_source = 'segment', segment_minor, reported_minor) AS minor_copy_number",
        )
        .selectExpr(
            "*",
            f"{method_expr} AS method",
            f"""coalesce(reported_alt, CASE WHEN per_cell = 0 THEN 0
                WHEN per_cell > 0 THEN {estimate_expr} END) AS expected_alt_copies""",
        )
        .selectExpr("*", f"if({ccf_expr} > 1, 1, {ccf_expr}) AS cancer_cell_fraction")
        .selectExpr("*", f"cancer_cell_fraction >= {CLONAL_CELL_FRACTION} AS clonal")
    )
