"""Test timeline, segment, matrix and ranking imports and study replacement on handwritten data."""

import pytest

from cohortmill.plans.importing import publish_area, validate_area
from cohortmill.publishing import views
from cohortmill.publishing.model import TABLES, DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.publishing.replacement import replace_studies
from cohortmill.sources.uploads import LineTable
from cohortmill.staging.area import StagingArea
from cohortmill.staging.export import area_dataset
from cohortmill.staging.job import stage
from cohortmill.validation.integrity import audit
from cohortmill.validation.job import BLANK_IDS, read_latest_findings
from tests import demo
from tests.demo import descriptor, tsv
from tests.support import to_multiset

FULL_MODEL = DataModel.of(*TABLES)


def make_profile_files(
    name: str, profile_type: str, *lines: str, **properties: str
) -> dict[str, list[str]]:
    """Build a data file and its descriptor, using ``name`` for both the file and the profile."""
    descriptor_lines = descriptor(
        profile_type, name, stable_id=name, profile_name=name, **properties
    )
    return {f"meta_{name}": descriptor_lines, name: tsv(*lines)}


# The study contains patients P1 and P2, with samples S1 and S2 respectively.
INITIAL_UPLOAD = (
    demo.study_files()
    | make_profile_files(
        "line",
        "CLINICAL/TIMELINE",
        "PATIENT_ID|START_DATE|AGENT",
        *["P1|-3|x"] * 2,
        "P2",
        "P9|1",
    )
    | make_profile_files(
        "seg", "COPY_NUMBER_ALTERATION/SEG", "ID|loc.start|loc.end", "S1|9|-1", "S9|1|2"
    )
    | make_profile_files(
        "rppa",
        "PROTEIN_LEVEL/Z-SCORE",
        "ref|S1|",
        "GENEA GENEB GENEA|1|2",
        "X|high",
        "|3",
    )
    | make_profile_files(
        "ic50",
        "GENERIC_ASSAY/LIMIT-VALUE",
        "id|NAME|S1|S2",
        "d1|Drug|>8|>",
        "d2||1e-3|",
    )
    | make_profile_files(
        "diet", "GENERIC_ASSAY/BINARY", "id|P1|S1", "salt|1|0", patient_level="true"
    )
    | make_profile_files(
        "panels",
        "GENE_PANEL_MATRIX/GENE_PANEL_MATRIX",
        "id|cna|no",
        "S1|B|X",
        "S1|A",
        "S2|C",
    )
    | make_profile_files("sets", "GENESET_SCORE/GSVA-SCORE", "id|S1|S2", "G1|0.5|NA")
    | make_profile_files(
        "tests", "GENESET_SCORE/P-VALUE", "id|S1", "G1|0.1", "G1|1e-50", "G2|0.3"
    )
    | make_profile_files(
        "peaks",
        "GISTIC_GENES_AMP/Q-VALUE",
        "chromosome|genes_in_region",
        "1|GENEA, X,X,",
        "2|",
    )
    | make_profile_files("ranks", "MUTSIG/Q-VALUE", "rank|gene", "1|GENEB", "2|NA")
)
INCREMENTAL_UPLOAD = make_profile_files(
    "panels", "GENE_PANEL_MATRIX/GENE_PANEL_MATRIX", "id|cna", "S2|NA"
) | make_profile_files("diet", "GENERIC_ASSAY/BINARY", "id|P2", "salt|0")
REPLACEMENT_UPLOAD = {
    name: lines for name, lines in demo.study_files().items() if "cna" not in name
}
REPLACEMENT_UPLOAD["maf.txt"] = REPLACEMENT_UPLOAD["maf.txt"][:3]


@pytest.fixture(scope="module")
def area(spark):
    """Stage all uploads. The first includes a second study that shares some mutation events."""
    twin_files = demo.study_files("twin")
    twin_files["maf.txt"] = twin_files["maf.txt"][:4]
    twin_lines_df = demo.make_uploads(spark, a=twin_files).table
    twin_lines_df = twin_lines_df.selectExpr(
        "replace(file_path, '/study/', '/twin/')", "line_no", "line_text"
    )
    uploads = demo.make_uploads(
        spark,
        a=INITIAL_UPLOAD,
        b=INCREMENTAL_UPLOAD,
        c=REPLACEMENT_UPLOAD,
        d=INCREMENTAL_UPLOAD,
    )
    area = StagingArea.scratch(spark)
    stage(area, LineTable(uploads.table.union(twin_lines_df)))
    return area


@pytest.fixture(scope="module")
def production(spark, area):
    production = ProductionDatabase.scratch(spark)
    for change_sets in ("a", ["a", "b", "c"]):
        publish_area(area, demo.lookups(spark), production, change_sets, FULL_MODEL)
    return production


@pytest.fixture(scope="module")
def snapshot(production):
    return production.snapshot()


def test_timeline_rows_become_events_with_sequential_ids(snapshot):
    events = to_multiset(
        views.timeline(snapshot),
        "clinical_event_id",
        "start_date",
        "attr_id",
        "attr_value",
    )
    assert events == to_multiset(
        [(1, -3, "agent", "x"), (2, -3, "agent", "x"), (3, None, None, None)]
    )


def test_publishes_segments_and_protein_levels(snapshot):
    segments_df = views.with_sample_names(snapshot, "copy_number_seg", "sample_id")
    assert to_multiset(
        segments_df, "sample_stable_id", "loc_start", "loc_end"
    ) == to_multiset([("S1", 9, None)])
    levels = to_multiset(snapshot["protein_level"], "entrez_gene_id", "protein_value")
    assert levels == to_multiset([(101, 1), (102, 1), (None, None)])


def test_assays_preserve_limit_values_and_inherit_published_patient_level_flag(
    snapshot,
):
    values_df = views.assay_values(snapshot).drop("change_set_id", "sample_type")
    assert to_multiset(values_df, *values_df.columns[2:]) == to_multiset(
        [
            ("d1", "Drug", "P1", "S1", ">8", ">", 8),
            ("d1", "Drug", "P2", "S2", ">", None, None),
            ("d2", None, "P1", "S1", "1e-3", None, 0.001),
            ("d2", None, "P2", "S2", None, None, None),
            ("salt", None, "P1", None, "1", None, None),
            ("salt", None, "P2", None, "0", None, None),
        ]
    )


def test_later_publish_overwrites_panel_link(snapshot):
    links_df = views.with_profile_and_sample_names(snapshot, "sample_profile")
    actual = to_multiset(
        links_df, "sample_stable_id", "change_set_id", "panel_id", "panels"
    )
    assert actual == to_multiset([("S1", "a", "A", 2), ("S2", "b", None, 0)])


def test_publishes_geneset_scores_and_significant_genes(snapshot):
    assert to_multiset(snapshot["geneset_score"], "score", "p_value") == to_multiset(
        [(0.5, 1e-50), (None, None)]
    )
    genes_df = views.significant_genes(snapshot)
    assert to_multiset(
        genes_df, "chromosome", "gene_rank", "hugo_symbol", "entrez_gene_id"
    ) == to_multiset(
        [
            ("1", None, "GENEA", 101),
            ("1", None, "X", None),
            ("2", None, None, None),
            (None, 1, "GENEB", 102),
            (None, 2, None, None),
        ]
    )


def test_omitted_rows_are_reported(production):
    assert to_multiset(
        production.omissions(), "target_table", "reason", "subject", "row_count"
    ) == to_multiset(
        [
            ("clinical_event", "unknown_patient", "P9", 1),
            ("copy_number_seg", "unknown_sample", "S9", 1),
            ("protein_level", "unknown_sample", None, 1),
            ("protein_level", "blank_id", "S1", 1),
            ("generic_assay_value", "unknown_sample", "NAME", 2),
            ("generic_assay_value", "unknown_patient", "S1", 1),
            ("sample_profile", "unknown_profile", "no", 1),
            ("geneset_score", "no_score", "G2", 1),
            ("gistic_to_gene", "unknown_gene", "X", 1),
        ]
    )


def test_validation_reports_blank_ids(spark, area):
    validate_area(area, demo.lookups(spark))
    actual = to_multiset(
        read_latest_findings(area, BLANK_IDS),
        "change_set_id",
        "column_name",
        "staged_rows",
        "blank_rows",
    )
    assert actual == to_multiset(
        [("a", "composite_element_ref", 4, 1), ("a", "sample_id", 4, 1)]
    )


def test_replacing_study_leaves_other_studies_unchanged(
    spark, area, production, snapshot
):
    cloned_db = production.clone(ProductionDatabase.scratch(spark).root)
    lookups = demo.lookups(spark)
    dataset = area_dataset(area, lookups)
    assert to_multiset(replace_studies(dataset, cloned_db)) == to_multiset(
        [("demo", "c")]
    )
    new_snapshot = cloned_db.snapshot()

    studies = to_multiset(
        new_snapshot["cancer_study"], "cancer_study_identifier", "cancer_study_id"
    )
    assert studies == to_multiset([("twin", 2), ("demo", 3)])
    for table in FULL_MODEL.tables:
        if "cancer_study_id" in TABLES[table].columns:
            twin_rows = to_multiset(snapshot[table].where("cancer_study_id = 2"))
            assert (
                to_multiset(new_snapshot[table].where("cancer_study_id != 3"))
                == twin_rows
            )
    assert to_multiset(new_snapshot["type_of_cancer"]) == to_multiset(
        snapshot["type_of_cancer"]
    )
    events = to_multiset(
        new_snapshot["mutation_event"], "change_set_id", "start_position"
    )
    assert events == to_multiset([("a", 100), ("c", 100)])
    assert audit(new_snapshot).where("violations != 0").isEmpty()
    assert (
        snapshot["clinical_event"].count() == 3
        and new_snapshot["clinical_event"].isEmpty()
    )

    assert replace_studies(dataset, cloned_db).isEmpty()
    assert cloned_db.snapshot().version == new_snapshot.version
    publish_area(area, lookups, cloned_db, model=FULL_MODEL)
    assert to_multiset(
        cloned_db.snapshot()["generic_entity"], "change_set_id", "cancer_study_id"
    ) == {("d", 3): 1}
