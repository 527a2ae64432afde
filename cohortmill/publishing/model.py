"""Table definitions for the production database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from cohortmill.publishing.events import (
    IDENTITY_BY_ALLELE,
    IDENTITY_BY_SITE,
    EventIdentity,
)


@dataclass(frozen=True)
class ProductionTable:
    """A table's columns, dependencies (referenced or source tables) and surrogate key.

    Every table also has ``change_set_id``, the change set that published the row. If ``unique`` is
    set, rows are deduplicated on those columns at read time, keeping the latest ``revision``.
    ``optional`` lists the nullable foreign keys.
    """

    own_columns: str
    needs: tuple[str, ...] = ()
    key: str | None = None
    unique: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The stored schema as a DDL string."""
        return f"change_set_id string, {self.own_columns}"

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return [definition.split()[0] for definition in self.schema.split(",")]


# Table and column names match what consumers of the study model expect. The study key is also
# denormalized onto every study-scoped row, so a single study can be read without joins.
TABLES = {
    "type_of_cancer": ProductionTable(
        "type_of_cancer_id string, name string, dedicated_color string, short_name string, "
        "parent string"
    ),
    "cancer_study": ProductionTable(
        "cancer_study_id bigint, cancer_study_identifier string, type_of_cancer_id string, "
        "name string, description string, public int, pmid string, groups string, "
        "citation string, status int, import_date timestamp, reference_genome_id bigint",
        key="cancer_study_id",
    ),
    "patient": ProductionTable(
        "internal_id bigint, stable_id string, cancer_study_id bigint",
        needs=("cancer_study",),
        key="internal_id",
    ),
    "clinical_attribute_meta": ProductionTable(
        "attr_id string, display_name string, description string, datatype string, "
        "patient_attribute int, priority bigint, cancer_study_id bigint",
        needs=("cancer_study",),
    ),
    "clinical_patient": ProductionTable(
        "internal_id bigint, attr_id string, attr_value string, cancer_study_id bigint",
        needs=("patient",),
    ),
    "sample": ProductionTable(
        "internal_id bigint, stable_id string, sample_type string, patient_id bigint, "
        "cancer_study_id bigint",
        needs=("patient",),
        key="internal_id",
    ),
    "clinical_sample": ProductionTable(
        "internal_id bigint, attr_id string, attr_value string, cancer_study_id bigint",
        needs=("sample",),
    ),
    "genetic_profile": ProductionTable(
        "genetic_profile_id bigint, stable_id string, cancer_study_id bigint, "
        "genetic_alteration_type string, generic_assay_type string, datatype string, name string, "
        "description string, show_profile_in_analysis_tab int, pivot_threshold double, "
        "sort_order string, patient_level int",
        needs=("cancer_study",),
        key="genetic_profile_id",
    ),
    "mutation_event": ProductionTable(
        "entrez_gene_id bigint, chr string, start_position bigint, end_position bigint, "
        "reference_allele string, mutation_type string, mutation_event_id bigint, "
        "tumor_seq_allele string, protein_change string, ncbi_build string, strand string, "
        "variant_type string, db_snp_rs string, db_snp_val_status string, refseq_mrna_id string, "
        "codon_change string, uniprot_accession string, protein_pos_start int, "
        "protein_pos_end int, canonical_transcript int, keyword string, maf_rows bigint",
        needs=("sample",),
        key="mutation_event_id",
    ),
    "mutation": ProductionTable(
        "mutation_event_id bigint, genetic_profile_id bigint, sample_id bigint, "
        "entrez_gene_id bigint, center string, sequencer string, mutation_status string, "
        "validation_status string, tumor_seq_allele1 string, tumor_seq_allele2 string, "
        "matched_norm_sample_barcode string, match_norm_seq_allele1 string, "
        "match_norm_seq_allele2 string, tumor_validation_allele1 string, "
        "tumor_validation_allele2 string, match_norm_validation_allele1 string, "
        "match_norm_validation_allele2 string, verification_status string, "
        "sequencing_phase string, sequence_source string, validation_method string, score string, "
        "bam_file string, tumor_alt_count int, tumor_ref_count int, normal_alt_count int, "
        "normal_ref_count int, amino_acid_change string, cancer_study_id bigint",
        needs=("mutation_event", "genetic_profile"),
    ),
    "admission": ProductionTable(
        "cancer_study_identifier string, outcome string", needs=("cancer_study",)
    ),
    "structural_variant": ProductionTable(
        "sample_id bigint, sv_status string, site1_entrez_gene_id bigint, site1_chromosome string, "
        "site1_position bigint, site2_entrez_gene_id bigint, site2_chromosome string, "
        "site2_position bigint, ncbi_build string, event_info string, dna_support string, "
        "rna_support string, annotation string, cancer_study_id bigint",
        needs=("sample",),
    ),
    "gene_value": ProductionTable(
        "genetic_profile_id bigint, sample_id bigint, entrez_gene_id bigint, hugo_symbol string, "
        "gene_value float, cancer_study_id bigint",
        needs=("sample", "genetic_profile"),
    ),
    "case_list_member": ProductionTable(
        "stable_id string, name string, list_position bigint, sample_id bigint, "
        "cancer_study_id bigint",
        needs=("sample",),
    ),
    "mutation_keyword": ProductionTable(
        "mutation_event_id bigint, keyword string", needs=("mutation_event",)
    ),
    "allele_specific_copy_number": ProductionTable(
        "mutation_event_id bigint, genetic_profile_id bigint, sample_id bigint, method string, "
        "purity double, allele_fraction double, total_copy_number int, minor_copy_number int, "
        "total_source string, expected_alt_copies int, cancer_cell_fraction double, "
        "clonal boolean, cancer_study_id bigint",
        needs=("mutation_event", "genetic_profile", "clinical_sample"),
    ),
    "clinical_event": ProductionTable(
        "clinical_event_id bigint, patient_id bigint, start_date bigint, stop_date bigint, "
        "event_type string, cancer_study_id bigint",
        needs=("sample",),
        key="clinical_event_id",
    ),
    "clinical_event_data": ProductionTable(
        "clinical_event_id bigint, attr_id string, attr_value string, cancer_study_id bigint",
        needs=("clinical_event",),
    ),
    "copy_number_seg": ProductionTable(
        "sample_id bigint, chrom string, loc_start bigint, loc_end bigint, num_mark int, "
        "seg_mean float, cancer_study_id bigint",
        needs=("sample",),
    ),
    "gistic": ProductionTable(
        "gistic_roi_id bigint, genetic_alteration_type string, chromosome string, "
        "peak_start bigint, peak_end bigint, q_value double, cancer_study_id bigint",
        needs=("cancer_study",),
        key="gistic_roi_id",
    ),
    "gistic_to_gene": ProductionTable(
        "gistic_roi_id bigint, hugo_symbol string, entrez_gene_id bigint, cancer_study_id bigint",
        needs=("gistic",),
    ),
    "mut_sig": ProductionTable(
        "hugo_symbol string, entrez_gene_id bigint, gene_rank bigint, n bigint, n_total bigint, "
        "p_value double, q_value double, cancer_study_id bigint",
        needs=("cancer_study",),
    ),
    "protein_level": ProductionTable(
        "genetic_profile_id bigint, sample_id bigint, composite_element_ref string, "
        "antibody string, entrez_gene_id bigint, protein_value float, cancer_study_id bigint",
        needs=("sample", "genetic_profile"),
    ),
    "generic_entity": ProductionTable(
        "generic_entity_id bigint, genetic_profile_id bigint, stable_id string, name string, "
        "cancer_study_id bigint",
        needs=("genetic_profile",),
        key="generic_entity_id",
    ),
    "generic_assay_value": ProductionTable(
        "genetic_profile_id bigint, generic_entity_id bigint, patient_id bigint, sample_id bigint, "
        "assay_value string, limit_sign string, numeric_value double, cancer_study_id bigint",
        needs=("sample", "generic_entity"),
        optional=("patient_id", "sample_id"),
    ),
    "sample_profile": ProductionTable(
        "genetic_profile_id bigint, sample_id bigint, panel_id string, panels bigint, "
        "revision bigint, cancer_study_id bigint",
        needs=("sample", "genetic_profile"),
        unique=("cancer_study_id", "genetic_profile_id", "sample_id"),
    ),
    "geneset_score": ProductionTable(
        "genetic_profile_id bigint, sample_id bigint, geneset_id string, score double, "
        "p_value double, cancer_study_id bigint",
        needs=("sample", "genetic_profile"),
    ),
}

CORE_TABLES = (
    "type_of_cancer",
    "cancer_study",
    "patient",
    "clinical_attribute_meta",
    "clinical_patient",
    "sample",
    "clinical_sample",
    "genetic_profile",
    "mutation_event",
    "mutation",
)


@dataclass(frozen=True)
class DataModel:
    """A database's tables and event identity. Neither can change after the first publish."""

    tables: tuple[str, ...]
    events: EventIdentity

    @classmethod
    def of(cls, *tables: str, events: EventIdentity = IDENTITY_BY_SITE) -> DataModel:
        """Build a model from the given tables and their transitive dependencies."""
        required_tables = set(tables)
        if unknown_tables := required_tables - TABLES.keys():
            raise ValueError(
                f"No such production table: {', '.join(sorted(unknown_tables))}"
            )
        for name in reversed(TABLES):
            if name in required_tables:
                required_tables.update(TABLES[name].needs)
        return cls(tuple(name for name in TABLES if name in required_tables), events)

    @classmethod
    def from_record(cls, record: Mapping) -> DataModel:
        """Deserialize a model from the output of :meth:`record`."""
        identities = {
            identity.name: identity
            for identity in (IDENTITY_BY_SITE, IDENTITY_BY_ALLELE)
        }
        return cls(tuple(record["tables"]), identities[record["events"]])

    def record(self) -> dict[str, object]:
        """Serialize the model for a commit record."""
        return {"tables": list(self.tables), "events": self.events.name}


CORE_MODEL = DataModel.of("admission", *CORE_TABLES)
