"""Reports computed directly from uploaded timelines, segments and peaks, without staging them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import BIGINT, DOUBLE, UNSIGNED_INT
from cohortmill.functions.paths import extract_folder
from cohortmill.operators.intervals import OverlapCount
from cohortmill.operators.materialize import checkpoint
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.sources.uploads import LineTable
from cohortmill.staging import routes
from cohortmill.staging.intake import Intake
from cohortmill.staging.routes import Route
from cohortmill.staging.tables import Field, StagingTable, numbers, text_fields

# Minimum absolute log2 ratio for a segment to count as gained or lost.
ALTERED_SEGMENT_MEAN = 0.2
# About 8 million bases, so that no interval spans more than 512 bins.
_BIN_WIDTH = 2**23


def _route_with_fields(route: Route, *fields: Field) -> Route:
    return replace(route, table=StagingTable(route.table.name, fields))


_EVENTS_ROUTE = _route_with_fields(
    routes.TIMELINE,
    *text_fields("patient_id", "sample_id", "event_type", "agent"),
    *numbers(BIGINT, "start_date", "stop_date"),
)
_SEGMENTS_ROUTE = _route_with_fields(
    routes.CNA_SEGMENTS,
    Field("sample_id", header="id"),
    Field("chromosome", header="chrom"),
    *numbers(UNSIGNED_INT, "loc_start", "loc_end"),
    Field("seg_mean", DOUBLE),
)
_PEAKS_ROUTE = _route_with_fields(
    routes.GISTIC_PEAKS,
    Field("chromosome"),
    *numbers(UNSIGNED_INT, "peak_start", "peak_end"),
)


def _read(intake: Intake, route: Route, *passthrough_cols: str) -> DataFrame:
    df = intake.read(route, ["meta_path", *passthrough_cols]).drop("bad_numbers")
    # The generator blocks predicate pushdown. Otherwise, each filter would split the line again.
    return df.selectExpr("inline(array(struct(*)))").withColumn(
        "folder", extract_folder("meta_path")
    )


def _read_segments(intake: Intake) -> DataFrame:
    return _read(intake, _SEGMENTS_ROUTE).dropna().where("loc_start <= loc_end")


def treatment_history(uploads: LineTable) -> DataFrame:
    """Count the patient's completed and ongoing treatments at the time of each specimen.

    Treatment starts, specimens and treatment stops are ordered per patient and counted with
    running totals in a single pass, which avoids joining specimens to treatments.
    """
    patient_key = ["folder", "patient_id"]
    events = (
        _read(Intake(uploads, [_EVENTS_ROUTE]), _EVENTS_ROUTE)
        .dropna(subset=["patient_id", "start_date"])
        .where(
            "event_type = 'TREATMENT' OR event_type = 'SPECIMEN' AND sample_id IS NOT NULL"
        )
        .selectExpr(
            *patient_key,
            "start_date",
            "CASE WHEN event_type = 'SPECIMEN' THEN sample_id END AS sample_id",
            "CASE WHEN event_type = 'TREATMENT' THEN agent END AS agent",
            "if(event_type = 'TREATMENT', greatest(stop_date, start_date), NULL) AS stop_date",
        )
        .distinct()
    )
    # Within a day, sort starts, then specimens, then stops, so both treatment bounds are inclusive.
    event_points = events.selectExpr(
        *patient_key,
        "sample_id",
        """inline(if(sample_id IS NULL,
            array(struct(start_date AS day, 0 AS phase), struct(stop_date AS day, 2 AS phase)),
            array(struct(start_date AS day, 1 AS phase))))""",
    )
    running_totals = with_running_aggregates(
        event_points.groupBy(*event_points.columns).count(),
        group=patient_key,
        order=["day", "phase", "sample_id"],
        sums={
            "started": F.expr("if(phase = 0, count, 0)"),
            "stopped": F.expr("if(phase = 2, count, 0)"),
        },
        maxima={"last_stop": F.expr("CASE WHEN phase = 2 THEN day END")},
    )
    return running_totals.where("phase = 1").selectExpr(
        *patient_key,
        "sample_id",
        "day AS specimen_day",
        "stopped AS prior_treatments",
        "started - stopped AS ongoing_treatments",
        "try_subtract(day, last_stop) AS days_since_treatment",
    )


def altered_genome_fractions(uploads: LineTable) -> DataFrame:
    """Compute the fraction of measured bases gained or lost, per segment file and sample."""
    segment_length_sql = "loc_end - loc_start + 1"
    is_altered_sql = f"abs(seg_mean) >= {ALTERED_SEGMENT_MEAN}D"
    return (
        _read_segments(Intake(uploads, [_SEGMENTS_ROUTE]))
        .drop("folder")
        .distinct()
        .groupBy("meta_path", "sample_id")
        .agg(
            F.expr(f"sum({segment_length_sql}) AS measured_bases"),
            F.expr(
                f"sum(if({is_altered_sql}, {segment_length_sql}, 0)) AS altered_bases"
            ),
        )
        .selectExpr("*", "altered_bases / measured_bases AS fraction_altered")
    )


def peak_support(uploads: LineTable) -> DataFrame:
    """Count the samples in each peak's folder with overlapping segments: total, gained and lost."""
    intake = Intake(uploads, [_PEAKS_ROUTE, _SEGMENTS_ROUTE])
    peak_key = [
        "folder",
        "genetic_alteration_type",
        "chromosome",
        "peak_start",
        "peak_end",
    ]
    non_null_peaks = _read(intake, _PEAKS_ROUTE, "genetic_alteration_type").dropna()
    peaks = checkpoint(
        non_null_peaks.where("peak_start <= peak_end").select(*peak_key).distinct()
    )
    overlap_counter = OverlapCount(
        fact_bounds=("loc_start", "loc_end"),
        region_bounds=("peak_start", "peak_end"),
        on=("folder", "chromosome"),
        owner="sample_id",
        kinds={
            "samples": "true",
            "gained_samples": f"seg_mean >= {ALTERED_SEGMENT_MEAN}D",
            "lost_samples": f"seg_mean <= -{ALTERED_SEGMENT_MEAN}D",
        },
        bin_width=_BIN_WIDTH,
    )
    return overlap_counter.of(_read_segments(intake), peaks)
