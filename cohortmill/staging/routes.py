"""Routes that map descriptors to a file layout and a target staging table.

A set of routes is a plain tuple. Extend one to stage a custom file type::

    routes = (*STANDARD_ROUTES, Route(my_table, RECORD, types=("MY_TYPE/MY_FORMAT",)))
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cohortmill.functions.text import to_sql_literals
from cohortmill.staging import tables
from cohortmill.staging.layouts import (
    CLINICAL_DEFINITIONS,
    CLINICAL_VALUES,
    FULL_MATRIX,
    GENE_MATRIX,
    HEADERLESS,
    RECORD,
    SPARSE_MATRIX,
    Layout,
    RecordLayout,
)
from cohortmill.staging.tables import StagingTable
from cohortmill.staging.tags import OUTLINE_PARSER, descriptor_tags

DATA_FILE_KEY = "data_filename"


@dataclass(frozen=True)
class Route:
    """A routing rule that matches descriptors with one of ``types`` that satisfy ``condition``.

    Types have the form ``genetic_alteration_type/datatype``; an empty tuple matches any type.
    ``condition`` is a SQL predicate on the catalog. ``file_key`` is the descriptor key holding the
    file name, and ``supplement`` derives additional rows from the catalog itself. If ``loaded`` is
    false, files are only validated, for staging areas that do not need their rows.
    """

    table: StagingTable
    layout: Layout
    types: tuple[str, ...] = ()
    condition: str = "true"
    file_key: str = DATA_FILE_KEY
    supplement: Callable[[DataFrame], DataFrame] | None = None
    loaded: bool = True

    def takes_sql(self) -> str:
        """Return a SQL predicate that selects the catalog descriptors matching this route."""
        type_expr = "genetic_alteration_type || '/' || datatype"
        matches_type = (
            f"{type_expr} IN ({to_sql_literals(*self.types)})" if self.types else "true"
        )
        return f"coalesce({matches_type} AND ({self.condition}), false)"

    def file_name_sql(self) -> str:
        """Return SQL that reads a descriptor's declared file name from the catalog."""
        if self.file_key == DATA_FILE_KEY:
            return DATA_FILE_KEY
        return f"other[{to_sql_literals(self.file_key)}]"


def _make_resource_route(table: StagingTable, resource_type: str) -> Route:
    return Route(table, RECORD, condition=f"other['resource_type'] = '{resource_type}'")


# Standard study file types. The type strings match the values used in descriptors.

CANCER_TYPES = Route(tables.CANCER_TYPE, HEADERLESS, ("CANCER_TYPE/CANCER_TYPE",))
PATIENT_VALUES = Route(
    tables.PATIENT_VALUES, CLINICAL_VALUES, ("CLINICAL/PATIENT_ATTRIBUTES",)
)
PATIENT_ATTRIBUTES = Route(
    tables.PATIENT_ATTRIBUTES, CLINICAL_DEFINITIONS, PATIENT_VALUES.types
)
SAMPLE_VALUES = Route(
    tables.SAMPLE_VALUES, CLINICAL_VALUES, ("CLINICAL/SAMPLE_ATTRIBUTES",)
)
SAMPLE_ATTRIBUTES = Route(
    tables.SAMPLE_ATTRIBUTES, CLINICAL_DEFINITIONS, SAMPLE_VALUES.types
)
TIMELINE = Route(tables.TIMELINE, RECORD, ("CLINICAL/TIMELINE",))
PROTEIN_LEVELS = Route(
    tables.PROTEIN_LEVEL,
    SPARSE_MATRIX,
    ("PROTEIN_LEVEL/LOG2-VALUE", "PROTEIN_LEVEL/Z-SCORE", "PROTEIN_LEVEL/CONTINUOUS"),
)
CNA_DISCRETE = Route(
    tables.CNA_DISCRETE, GENE_MATRIX, ("COPY_NUMBER_ALTERATION/DISCRETE",)
)
CNA_DISCRETE_LONG = Route(
    tables.CNA_DISCRETE, RECORD, ("COPY_NUMBER_ALTERATION/DISCRETE_LONG",)
)
CNA_CONTINUOUS = Route(
    tables.CNA_CONTINUOUS,
    GENE_MATRIX,
    ("COPY_NUMBER_ALTERATION/CONTINUOUS", "COPY_NUMBER_ALTERATION/LOG2-VALUE"),
)
CNA_SEGMENTS = Route(tables.CNA_SEGMENTS, RECORD, ("COPY_NUMBER_ALTERATION/SEG",))
METHYLATION = "METHYLATION/CONTINUOUS"
EXPRESSION = Route(
    tables.MRNA_EXPRESSION,
    GENE_MATRIX,
    ("MRNA_EXPRESSION/CONTINUOUS", "MRNA_EXPRESSION/Z-SCORE", METHYLATION),
)
MUTATIONS = Route(
    tables.MAF, RECORD, ("MUTATION_EXTENDED/MAF", "MUTATION_UNCALLED/MAF")
)
GENE_PANELS = Route(
    tables.GENE_PANEL, FULL_MATRIX, ("GENE_PANEL_MATRIX/GENE_PANEL_MATRIX",)
)
STRUCTURAL_VARIANTS = Route(
    tables.STRUCTURAL_VARIANT, RECORD, ("STRUCTURAL_VARIANT/SV",)
)
GISTIC_PEAKS = Route(
    tables.GISTIC, RECORD, ("GISTIC_GENES_AMP/Q-VALUE", "GISTIC_GENES_DEL/Q-VALUE")
)
MUTSIG = Route(
    tables.MUTSIG, RecordLayout(renames=(("N", "n_total"),)), ("MUTSIG/Q-VALUE",)
)
GENESET_SCORES = Route(
    tables.GENESET, FULL_MATRIX, ("GENESET_SCORE/GSVA-SCORE", "GENESET_SCORE/P-VALUE")
)
GENERIC_ASSAYS = Route(
    tables.GENERIC_ASSAY,
    SPARSE_MATRIX,
    ("GENERIC_ASSAY/LIMIT-VALUE", "GENERIC_ASSAY/BINARY", "GENERIC_ASSAY/CATEGORICAL"),
)

DRIVER_ANNOTATIONS = Route(
    tables.DRIVER_ANNOTATIONS, RECORD, file_key="annotations_filename"
)
ALLELE_SEGMENTS = Route(
    tables.ALLELE_SEGMENTS, RECORD, file_key="allele_segments_filename"
)
RESOURCE_DEFINITIONS = _make_resource_route(tables.RESOURCE_DEFINITION, "DEFINITION")
RESOURCE_LINKS = (
    _make_resource_route(tables.RESOURCE_STUDY, "STUDY"),
    _make_resource_route(tables.RESOURCE_PATIENT, "PATIENT"),
    _make_resource_route(tables.RESOURCE_SAMPLE, "SAMPLE"),
)
STUDY_TAGS = Route(
    tables.STUDY_TAGS, OUTLINE_PARSER, file_key="tags_file", supplement=descriptor_tags
)

CLINICAL_ROUTES = (PATIENT_ATTRIBUTES, PATIENT_VALUES, SAMPLE_ATTRIBUTES, SAMPLE_VALUES)
STANDARD_ROUTES = (
    CANCER_TYPES,
    *CLINICAL_ROUTES,
    TIMELINE,
    PROTEIN_LEVELS,
    CNA_DISCRETE,
    CNA_DISCRETE_LONG,
    CNA_CONTINUOUS,
    CNA_SEGMENTS,
    EXPRESSION,
    MUTATIONS,
    GENE_PANELS,
    STRUCTURAL_VARIANTS,
    GISTIC_PEAKS,
    MUTSIG,
    GENESET_SCORES,
    GENERIC_ASSAYS,
)
# Supplementary study files that have no descriptor type of their own.
COMPANION_ROUTES = (
    DRIVER_ANNOTATIONS,
    ALLELE_SEGMENTS,
    RESOURCE_DEFINITIONS,
    *RESOURCE_LINKS,
    STUDY_TAGS,
)


def make_routes_loading_only(*routes_to_load: Route) -> tuple[Route, ...]:
    """Return the standard routes, with all except ``routes_to_load`` set to validate only."""
    return tuple(
        replace(route, loaded=route in routes_to_load) for route in STANDARD_ROUTES
    )
