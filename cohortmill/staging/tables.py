"""Schema definitions for the staging tables."""

from dataclasses import dataclass

from cohortmill.functions.numbers import (
    BIGINT,
    DOUBLE,
    FLOAT,
    INT,
    TINYINT,
    UNSIGNED_BYTE,
    UNSIGNED_INT,
    NumberType,
)


@dataclass(frozen=True)
class Field:
    """A staging table column. It is a string unless ``number`` specifies a numeric type.

    ``header`` is its normalised name in record files, if different from ``name``. A ``required``
    column can still be staged with missing values; validation reports them.
    """

    name: str
    number: NumberType | None = None
    header: str | None = None
    required: bool = False

    @property
    def source(self) -> str:
        """The normalised header name that the column is read from."""
        return self.header or self.name

    @property
    def definition(self) -> str:
        """The column's DDL definition, for use in a schema string."""
        return f"`{self.name}` {self.number.sql_type if self.number else 'string'}"


@dataclass(frozen=True)
class StagingTable:
    """The schema and sort order of a staging table.

    Every stored row also has ``stage_meta_id`` (its descriptor ID) and ``bad_numbers`` (the count
    of its values set to null because numeric parsing failed). Invalid IDs in unpivoted lines are
    counted separately. ``keeps_other`` adds the ``other`` map for unmapped source columns, and
    ``keeps_line_no`` adds the source line number.
    """

    name: str
    fields: tuple[Field, ...]
    sort_by: tuple[str, ...] = ()
    keeps_other: bool = False
    keeps_line_no: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the columns declared in ``fields``."""
        return [field.name for field in self.fields]

    @property
    def order(self) -> tuple[str, ...]:
        """The sort keys for each output file."""
        return ("stage_meta_id", *self.sort_by)

    @property
    def has_numbers(self) -> bool:
        """Whether the table has any numeric fields."""
        return any(field.number for field in self.fields)

    @property
    def data_schema(self) -> str:
        """The DDL schema string, excluding ``bad_numbers``."""
        definitions = [
            "stage_meta_id string",
            *(field.definition for field in self.fields),
        ]
        if self.keeps_other:
            definitions.append("other map<string,string>")
        if self.keeps_line_no:
            definitions.append("line_no bigint")
        return ", ".join(definitions)

    @property
    def schema(self) -> str:
        """The full DDL schema string of the stored table."""
        return f"{self.data_schema}, bad_numbers int"


def text_fields(*names: str, required: bool = False) -> tuple[Field, ...]:
    """Create string fields with the given names."""
    return tuple(Field(name, required=required) for name in names)


def numbers(number_type: NumberType, *names: str) -> tuple[Field, ...]:
    """Create optional fields of the given numeric type."""
    return tuple(Field(name, number_type) for name in names)


def _site_fields(prefix: str) -> tuple[Field, ...]:
    return (
        *text_fields(f"{prefix}_hugo_symbol", f"{prefix}_ensembl_transcript_id"),
        Field(f"{prefix}_entrez_gene_id", BIGINT),
        Field(f"{prefix}_region_number", UNSIGNED_INT),
        *text_fields(f"{prefix}_region", f"{prefix}_chromosome", f"{prefix}_contig"),
        Field(f"{prefix}_position", UNSIGNED_INT),
        Field(f"{prefix}_description"),
    )


META_TABLE = "meta"
META_SCHEMA = (
    "stage_meta_id string, cancer_study_identifier string, genetic_alteration_type string, "
    "datatype string, stable_id string, other map<string,string>, change_set_id string"
)

# The columns below follow the names and conventional order of the study file formats.

_GENE_FIELDS = (Field("hugo_symbol"), Field("entrez_gene_id", BIGINT))
_PATIENT_ID_FIELD = Field("patient_id", required=True)
_SAMPLE_ID_FIELD = Field("sample_id", required=True)
_ATTRIBUTE_ID_FIELD = Field("attr_id", required=True)
_RESOURCE_ID_FIELD = Field("resource_id", required=True)
_DEFINITION_FIELDS = (
    _ATTRIBUTE_ID_FIELD,
    *text_fields("display_name", "description", "attr_type"),
    Field("priority", UNSIGNED_INT),
)
_SAMPLE_GENE_SORT_KEYS = ("sample_id", "hugo_symbol", "entrez_gene_id")

CANCER_TYPE = StagingTable(
    "cancer_type",
    (
        Field("type_of_cancer", required=True),
        *text_fields(
            "cancer_name", "dedicated_color", "short_name", "parent_type_of_cancer"
        ),
    ),
    sort_by=("type_of_cancer",),
)
PATIENT_ATTRIBUTES = StagingTable(
    "patient_attributes", _DEFINITION_FIELDS, sort_by=("attr_id",)
)
SAMPLE_ATTRIBUTES = StagingTable(
    "sample_attributes", _DEFINITION_FIELDS, sort_by=("attr_id",)
)
PATIENT_VALUES = StagingTable(
    "patient_values",
    (_PATIENT_ID_FIELD, _ATTRIBUTE_ID_FIELD, Field("attr_value")),
    sort_by=("patient_id", "attr_id"),
)
SAMPLE_VALUES = StagingTable(
    "sample_values",
    (_PATIENT_ID_FIELD, _SAMPLE_ID_FIELD, _ATTRIBUTE_ID_FIELD, Field("attr_value")),
    sort_by=("sample_id", "attr_id"),
)
TIMELINE = StagingTable(
    "timeline",
    (
        _PATIENT_ID_FIELD,
        *numbers(BIGINT, "start_date", "stop_date"),
        *text_fields("event_type", "sample_id", "style_shape", "style_color"),
    ),
    sort_by=("patient_id",),
    keeps_other=True,
)
PROTEIN_LEVEL = StagingTable(
    "protein_level",
    (
        Field("composite_element_ref", required=True),
        _SAMPLE_ID_FIELD,
        Field("protein_value", FLOAT),
    ),
    sort_by=("sample_id", "composite_element_ref"),
)
CNA_DISCRETE = StagingTable(
    "cna_discrete",
    (
        *_GENE_FIELDS,
        _SAMPLE_ID_FIELD,
        Field("cna_value", TINYINT, header="value", required=True),
    ),
    sort_by=_SAMPLE_GENE_SORT_KEYS,
    keeps_other=True,
)
CNA_CONTINUOUS = StagingTable(
    "cna_continuous",
    (*_GENE_FIELDS, _SAMPLE_ID_FIELD, Field("gene_value", FLOAT)),
    sort_by=_SAMPLE_GENE_SORT_KEYS,
)
CNA_SEGMENTS = StagingTable(
    "cna_segments",
    (
        Field("sample_id", header="id", required=True),
        Field("chrom"),
        *numbers(UNSIGNED_INT, "loc_start", "loc_end"),
        Field("num_mark", INT),
        Field("seg_mean", FLOAT),
    ),
    sort_by=("sample_id", "chrom", "loc_start"),
)
MRNA_EXPRESSION = StagingTable(
    "mrna_expression",
    (*_GENE_FIELDS, _SAMPLE_ID_FIELD, Field("gene_value", FLOAT)),
    sort_by=_SAMPLE_GENE_SORT_KEYS,
)
MAF = StagingTable(
    "maf",
    (
        Field("hugo_symbol", required=True),
        Field("entrez_gene_id", BIGINT),
        Field("center"),
        *text_fields("ncbi_build", "chromosome", required=True),
        *numbers(UNSIGNED_INT, "start_position", "end_position"),
        Field("strand"),
        Field("variant_classification", required=True),
        Field("variant_type"),
        Field("reference_allele", required=True),
        Field("tumor_seq_allele1"),
        Field("tumor_seq_allele2", required=True),
        *text_fields("dbsnp_rs", "dbsnp_val_status"),
        Field("tumor_sample_barcode", required=True),
        *text_fields(
            "matched_norm_sample_barcode",
            "match_norm_seq_allele1",
            "match_norm_seq_allele2",
        ),
        *text_fields("tumor_validation_allele1", "tumor_validation_allele2"),
        *text_fields("match_norm_validation_allele1", "match_norm_validation_allele2"),
        *text_fields(
            "verification_status",
            "validation_status",
            "mutation_status",
            "sequencing_phase",
        ),
        *text_fields(
            "sequence_source", "validation_method", "score", "bam_file", "sequencer"
        ),
        Field("hgvsp_short", required=True),
        *numbers(INT, "t_alt_count", "t_ref_count", "n_alt_count", "n_ref_count"),
    ),
    sort_by=("tumor_sample_barcode", "hugo_symbol", "entrez_gene_id", "start_position"),
    keeps_other=True,
)
GENE_PANEL = StagingTable(
    "gene_panel",
    text_fields("sample_id", "profile_id", "panel_id", required=True),
    sort_by=("sample_id",),
)
STRUCTURAL_VARIANT = StagingTable(
    "structural_variant",
    (
        *text_fields("sample_id", "sv_status", required=True),
        *_site_fields("site1"),
        *_site_fields("site2"),
        Field("site2_effect_on_frame"),
        Field("ncbi_build", required=True),
        Field("sv_class", header="class"),
        *numbers(UNSIGNED_INT, "tumor_split_read_count", "tumor_paired_end_read_count"),
        *text_fields("event_info", "connection_type", "breakpoint_type", "annotation"),
        *text_fields("dna_support", "rna_support"),
        *numbers(UNSIGNED_INT, "sv_length", "normal_read_count", "tumor_read_count"),
        *numbers(UNSIGNED_INT, "normal_variant_count", "tumor_variant_count"),
        *numbers(
            UNSIGNED_INT, "normal_paired_end_read_count", "normal_split_read_count"
        ),
        Field("sv_comments", header="comments"),
    ),
    sort_by=("sample_id", "site1_hugo_symbol", "site2_hugo_symbol"),
    keeps_other=True,
)
GISTIC = StagingTable(
    "gistic",
    (
        Field("chromosome", required=True),
        *numbers(UNSIGNED_INT, "peak_start", "peak_end"),
        Field("genes_in_region"),
        Field("amp", FLOAT),
        Field("q_value", DOUBLE),
    ),
    sort_by=("chromosome",),
)
MUTSIG = StagingTable(
    "mutsig",
    (
        Field("gene_rank", UNSIGNED_INT, header="rank", required=True),
        Field("gene", required=True),
        *numbers(UNSIGNED_INT, "n", "n_total"),
        *numbers(DOUBLE, "p", "q"),
    ),
    sort_by=("gene_rank", "gene"),
)
GENESET = StagingTable(
    "geneset",
    (
        Field("geneset_id", required=True),
        _SAMPLE_ID_FIELD,
        Field("geneset_value", DOUBLE),
    ),
    sort_by=("geneset_id", "sample_id"),
)
GENERIC_ASSAY = StagingTable(
    "generic_assay",
    (Field("entity_stable_id", required=True), *text_fields("attr_id", "attr_value")),
    sort_by=("entity_stable_id",),
)

DRIVER_ANNOTATIONS = StagingTable(
    "driver_annotations",
    (
        *_GENE_FIELDS,
        _SAMPLE_ID_FIELD,
        *text_fields(
            "driver", "driver_annotation", "driver_tiers", "driver_tiers_annotation"
        ),
    ),
    sort_by=("hugo_symbol", "entrez_gene_id", "sample_id"),
)
ALLELE_SEGMENTS = StagingTable(
    "allele_segments",
    (
        _SAMPLE_ID_FIELD,
        Field("chromosome", required=True),
        *numbers(UNSIGNED_INT, "loc_start", "loc_end"),
        *numbers(INT, "total_copy_number", "minor_copy_number"),
    ),
    sort_by=("sample_id", "chromosome", "loc_start"),
)
RESOURCE_DEFINITION = StagingTable(
    "resource_definition",
    (
        _RESOURCE_ID_FIELD,
        *text_fields("display_name", "resource_type", required=True),
        Field("description"),
        Field("open_by_default", UNSIGNED_BYTE),
        Field("priority", INT),
    ),
    sort_by=("resource_id",),
    keeps_line_no=True,
)
RESOURCE_STUDY = StagingTable(
    "resource_study",
    (*text_fields("patient_id", "sample_id"), _RESOURCE_ID_FIELD, Field("url")),
    sort_by=("resource_id",),
)
RESOURCE_PATIENT = StagingTable(
    "resource_patient",
    (_PATIENT_ID_FIELD, Field("sample_id"), _RESOURCE_ID_FIELD, Field("url")),
    sort_by=("patient_id", "resource_id"),
)
RESOURCE_SAMPLE = StagingTable(
    "resource_sample",
    (_PATIENT_ID_FIELD, _SAMPLE_ID_FIELD, _RESOURCE_ID_FIELD, Field("url")),
    sort_by=("sample_id", "resource_id"),
)
STUDY_TAGS = StagingTable(
    "study_tags",
    text_fields("section", "tag", "tag_value"),
    sort_by=("line_no",),
    keeps_line_no=True,
)
