"""Mutation events: distinct mutations, independent of the samples they were called in."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import INT
from cohortmill.functions.text import to_sql_literals
from cohortmill.operators.materialize import write_scratch
from cohortmill.operators.ordering import number_rows
from cohortmill.operators.salting import find_hot_keys
from cohortmill.operators.sizing import get_task_bytes, estimate_num_tasks
from cohortmill.publishing.genes import GeneIndex
from cohortmill.publishing.roster import EntityRegistry, get_staged_mutations

# Variant classifications that truncate the protein, regardless of position in the gene.
TRUNCATING_CLASSES = (
    "Frame_Shift_Del",
    "Frame_Shift_Ins",
    "Nonsense_Mutation",
    "Nonstop_Mutation",
    "Splice_Site",
    "Translation_Start_Site",
)

# SQL expression for each event column, evaluated on staged mutations after gene resolution.
_EVENT_COLUMNS = {
    "entrez_gene_id": "entrez_gene_id",
    "chr": "chromosome",
    "start_position": "start_position",
    "end_position": "end_position",
    "reference_allele": "reference_allele",
    "mutation_type": "variant_classification",
    "ncbi_build": "ncbi_build",
    "strand": "strand",
    "variant_type": "variant_type",
    "db_snp_rs": "dbsnp_rs",
    "db_snp_val_status": "dbsnp_val_status",
    "refseq_mrna_id": "other['oncotator_refseq_mrna_id']",
    "codon_change": "other['oncotator_codon_change']",
    "uniprot_accession": "other['oncotator_uniprot_accession']",
    "protein_pos_start": INT.parse_sql("other['oncotator_protein_pos_start']"),
    "protein_pos_end": INT.parse_sql("other['oncotator_protein_pos_end']"),
    "amino_acid_change": "nullif(hgvsp_short, '')",
}
_LOCUS = ("entrez_gene_id", "chr", "start_position", "end_position")
# Approximate in-memory size of one mutation call during a sort.
_CALL_BYTES = 400

# Identifies an event within a change set. The hash is first: sorts compare the first key fastest.
EVENT_KEY = ("event_hash", "turn", "event")


@dataclass(frozen=True)
class EventIdentity:
    """An event deduplication key, and the SQL for the two columns that depend on that key."""

    name: str
    key: tuple[str, ...]
    tumor_seq_allele: str
    protein_change: str

    @property
    def columns(self) -> dict[str, str]:
        """The SQL expression for each event column."""
        identity_exprs = {
            "tumor_seq_allele": self.tumor_seq_allele,
            "protein_change": self.protein_change,
        }
        return _EVENT_COLUMNS | identity_exprs

    def with_event(self, calls_df: DataFrame) -> DataFrame:
        """Add ``event``, a null-safe struct of the key columns, and its hash ``event_hash``."""
        fields_sql = ", ".join(f"'{name}', {self.columns[name]}" for name in self.key)
        keyed_df = calls_df.selectExpr("*", f"named_struct({fields_sql}) AS event")
        return keyed_df.selectExpr("*", "xxhash64(event) AS event_hash")

    def distinct_events(self, calls_df: DataFrame) -> DataFrame:
        """Deduplicate on ``turn`` and ``event``, keeping each other column's non-null minimum.

        Most events have a single call, so map-side aggregation would add a sort for no benefit.
        Calls are instead range-partitioned by turn and event, which also suits key assignment.
        Only hot keys, events with too many calls for one task, are pre-aggregated.
        """
        spark = calls_df.sparkSession
        key_cols = ("turn", "event")
        non_key_exprs = {
            name: sql for name, sql in self.columns.items() if name not in self.key
        }

        def aggregate_events(df: DataFrame) -> DataFrame:
            min_exprs = (F.min(name).alias(name) for name in non_key_exprs)
            return df.groupBy(*key_cols).agg(
                F.expr("sum(maf_rows) AS maf_rows"), *min_exprs
            )

        select_exprs = (f"{sql} AS {name}" for name, sql in non_key_exprs.items())
        # Materialize so that the count and the range sampling don't each recompute the calls.
        events_df = write_scratch(
            self.with_event(calls_df).selectExpr(
                *key_cols, "1L maf_rows", *select_exprs
            )
        )
        row_count, is_hot_key = find_hot_keys(
            events_df, key_cols, get_task_bytes(spark) // _CALL_BYTES
        )
        if is_hot_key is not None:
            events_df = events_df.where(~is_hot_key).union(
                aggregate_events(events_df.where(is_hot_key))
            )
        partitioned_df = events_df.repartitionByRange(
            estimate_num_tasks(spark, row_count * _CALL_BYTES), *key_cols
        )
        return aggregate_events(partitioned_df).selectExpr(
            "xxhash64(event) AS event_hash", "*"
        )


# All substitutions at a site map to one event, so its protein change is a placeholder.
IDENTITY_BY_SITE = EventIdentity(
    "site",
    (*_LOCUS, "reference_allele", "mutation_type"),
    "tumor_seq_allele1",
    "'MUTATED'",
)
IDENTITY_BY_ALLELE = EventIdentity(
    "allele",
    (*_LOCUS, "protein_change", "tumor_seq_allele", "mutation_type"),
    """if(tumor_seq_allele1 != '' AND tumor_seq_allele1 IS DISTINCT FROM reference_allele,
        tumor_seq_allele1, tumor_seq_allele2)""",
    "hgvsp_short",
)


def build_shared_event_registry(registry: EntityRegistry) -> DataFrame:
    """Assign event IDs across all change sets, so later change sets never alter an existing ID."""
    calls_df = GeneIndex(registry.dataset["gene"]).resolve(
        registry.placed(get_staged_mutations(registry.dataset))
    )
    events_df = (
        IDENTITY_BY_SITE.with_event(calls_df)
        .select("turn", "event.*")
        .distinct()
        .groupBy(*IDENTITY_BY_SITE.key)
        .agg(F.min("turn").alias("turn"), F.count("*").alias("change_sets"))
    )
    numbered_df = number_rows(
        events_df, ["turn", *IDENTITY_BY_SITE.key], "event_id"
    ).lookup.rows
    return registry.with_change_set(numbered_df).selectExpr(
        *IDENTITY_BY_SITE.key,
        "event_id",
        "change_set_id AS first_change_set_id",
        "change_sets",
    )


def mutation_keyword() -> Column:
    """Build a keyword that groups events by effect, such as ``GENEA V600 missense``.

    Truncating events are grouped by gene; missense, in-frame and silent events by gene and residue.
    Reads ``hugo_gene_symbol``, ``mutation_type``, ``amino_acid_change`` and ``protein_pos_start``.
    The keyword is null for events without a gene.
    """
    residue_template = (
        "regexp_extract(amino_acid_change, '^p[.]([A-Za-z*]*)([0-9]+)', {})"
    )
    position_sql = (
        f"coalesce(nullif({residue_template.format(2)}, ''), string(protein_pos_start))"
    )
    effect_sql = f"""CASE
        WHEN mutation_type IN ({to_sql_literals(*TRUNCATING_CLASSES)}) THEN 'truncating'
        WHEN mutation_type = 'Missense_Mutation'
            THEN concat_ws(' ', coalesce({residue_template.format(1)}, '') || {position_sql}, 'missense')
        WHEN mutation_type = 'In_Frame_Del' THEN concat_ws(' ', {position_sql}, 'deletion')
        WHEN mutation_type = 'In_Frame_Ins' THEN concat_ws(' ', {position_sql}, 'insertion')
        WHEN mutation_type = 'Silent' THEN concat_ws(' ', {position_sql}, 'silent')
        ELSE coalesce(nullif(mutation_type, ''), 'unclassified')
    END"""
    return F.expr(f"hugo_gene_symbol || ' ' || {effect_sql}")
