"""Surrogate key assignment, continuing from the highest keys in a production database."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.text import non_empty
from cohortmill.operators.concurrency import computed_once
from cohortmill.operators.lookup import Lookup, estimate_size_bytes
from cohortmill.operators.materialize import measured
from cohortmill.operators.ordering import number_rows
from cohortmill.publishing.admission import PUBLISHED_TURN, STUDY, Admission
from cohortmill.publishing.events import EventIdentity
from cohortmill.publishing.genes import GeneIndex
from cohortmill.publishing.production import Snapshot
from cohortmill.publishing.roster import (
    LINEAGE_COLUMNS,
    PATIENTS,
    PROFILE_COLUMNS,
    PROFILES,
    SAMPLES,
    STUDIES,
    Entity,
    SubjectCounts,
    EntityRegistry,
    join_subjects,
)
from cohortmill.staging.tables import TIMELINE

_EVENT_FIELDS = ("start_date", "stop_date", "event_type")


class _StudyFilter(NamedTuple):
    names: Lookup
    lowest_key: int
    highest_key: int

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter to these studies and add their names. The key range enables file skipping."""
        in_range_df = df.where(
            F.col(STUDIES.key).between(self.lowest_key, self.highest_key)
        )
        return self.names.join(in_range_df, [STUDIES.key])


class KeyedEntityRegistry(EntityRegistry):
    """Entity registry for pending change sets, built on top of a published snapshot.

    Published entities keep their keys and are visible to every pending change set. New entities
    are numbered in queue order and then by natural key, so their keys are independent of
    partitioning and of how the queue is batched into runs.
    """

    def __init__(
        self, dataset: Dataset, queue: Lookup, base: Snapshot, identity: EventIdentity
    ):
        super().__init__(dataset, queue)
        self.base = base
        self.identity = identity
        self.last_keys: dict[str, int] = {}

    @computed_once
    def admission(self) -> Admission:
        published_df = (
            self.base["cancer_study"] if STUDIES.table in self.base.last_keys else None
        )
        return Admission(self.dataset["staged_meta"], self.queue, published_df)

    @computed_once
    def sample_ids(self) -> Lookup:
        grouped = self.samples.rows.groupBy(STUDY, "sample_id")
        return Lookup.of(grouped.agg(F.expr("min(since) AS since")))

    @computed_once
    def genes(self) -> GeneIndex:
        """The index used to match mutations to genes."""
        return GeneIndex(self.dataset["gene"])

    @computed_once
    def events(self) -> Lookup:
        """The distinct mutation events of each pending change set."""
        calls_df = self.mutation_mentions.of_known(
            self.descriptors.select(*LINEAGE_COLUMNS), self.sample_ids
        )
        events_df = self.identity.distinct_events(self.genes.resolve(calls_df))
        return self._number(
            "mutation_event", events_df, ["turn", "event"], "mutation_event_id"
        )

    @computed_once
    def clinical_events(self) -> Lookup:
        """Timeline rows for known patients, with extra columns in a sorted ``attributes`` array."""
        attribute_cols = (
            name
            for name in TIMELINE.columns
            if name not in ("patient_id", *_EVENT_FIELDS)
        )
        map_args = ", ".join(f"'{name}', {name}" for name in attribute_cols)
        entries_sql = f"concat(map_entries(map({map_args})), coalesce(map_entries(other), array()))"
        staged_df = self.dataset["staged_timeline"]
        lineage = self.lineage(self.descriptors)
        events_df = join_subjects(
            staged_df, lineage, self.patients, ("patient_id",)
        ).selectExpr(
            "turn",
            "patient_key AS patient_id",
            *_EVENT_FIELDS,
            f"sort_array(filter({entries_sql}, entry -> entry.value IS NOT NULL)) AS attributes",
            "change_set_id",
            "cancer_study_id",
        )
        return self._number(
            "clinical_event", events_df, events_df.columns, "clinical_event_id"
        )

    @computed_once
    def assay_entities(self) -> Lookup:
        """The entities and their names in each generic assay file that has a known profile."""
        entities_df = (
            self.dataset["staged_generic_assay"]
            .where(non_empty("entity_stable_id"))
            .groupBy("stage_meta_id", "entity_stable_id")
            .agg(
                F.expr(
                    "min(attr_value) FILTER (WHERE attr_id = 'NAME' AND attr_value != '') name"
                )
            )
        )
        lineage = self.lineage(self.profiled_descriptors, PROFILES.key)
        with_profile_df = lineage.join(entities_df, ["stage_meta_id"], costly=True)
        sort_cols = ["turn", "stage_meta_id", "entity_stable_id"]
        return self._number(
            "generic_entity", with_profile_df, sort_cols, "generic_entity_id"
        )

    @computed_once
    def peaks(self) -> Lookup:
        """The recurrent copy-number peaks (GISTIC rows) of the active descriptors."""
        lineage = self.lineage(self.descriptors, "genetic_alteration_type")
        peaks_df = lineage.join(self.dataset["staged_gistic"], ["stage_meta_id"])
        return self._number(
            "gistic", peaks_df, ["turn", *peaks_df.columns], "gistic_roi_id"
        )

    def with_study_key(self, df: DataFrame) -> DataFrame:
        """Add ``cancer_study_id`` by joining on the study identifier."""
        return self.studies.select(STUDY, STUDIES.key).join(df, [STUDY])

    def lineage(self, descriptors: Lookup, *extra_cols: str) -> Lookup:
        """Return descriptor lineage with the study key, so data rows need no separate join."""
        return descriptors.narrow(
            lambda df: self.with_study_key(df.select(*LINEAGE_COLUMNS, *extra_cols))
        )

    def with_sample_key(
        self, source: DataFrame | SubjectCounts, lineage: Lookup
    ) -> DataFrame:
        """Join to ``lineage`` and add ``sample_key``, with one row per matching known sample."""
        subject_counts = (
            source
            if isinstance(source, SubjectCounts)
            else SubjectCounts(source, ("sample_id",))
        )
        sample_keys = self.samples.select(STUDY, "sample_id", "since", SAMPLES.key)
        return subject_counts.join(lineage, sample_keys)

    def published_rows(self, table: str) -> DataFrame:
        """Return a table's published rows for the studies affected by the queued change sets."""
        df = self.base[table]
        return (
            self._touched.rows_of(df).select(*df.columns)
            if self._touched
            else df.limit(0)
        )

    def enrol(self, entity: Entity, candidates_df: DataFrame) -> Lookup:
        sort_cols = [
            "since",
            *(name for name in candidates_df.columns if name != "since"),
        ]
        if self._touched is None:
            return self._number(entity.table, candidates_df, sort_cols, entity.key)
        existing = Lookup.of(
            self._published(entity).selectExpr("*", f"{PUBLISHED_TURN}L AS since")
        )
        new_df = existing.join(candidates_df, entity.identity, "left_anti")
        return self._number(entity.table, new_df, sort_cols, entity.key).union(existing)

    def _number(
        self, table: str, df: DataFrame, sort_cols: list[str], key_col: str
    ) -> Lookup:
        numbered = number_rows(
            df, sort_cols, key_col, after=self.base.last_keys.get(table, 0)
        )
        self.last_keys[table] = numbered.last
        return numbered.lookup

    @computed_once
    def _touched(self) -> _StudyFilter | None:
        """A filter for the published studies affected by the queue, or None if there are none."""
        if STUDIES.table not in self.base.last_keys:
            return None
        studies_df = self.base["cancer_study"].select(STUDIES.key, STUDY)
        affected_df = studies_df.join(
            self.descriptors.rows.select(STUDY).distinct(), STUDY
        )
        affected_df, metrics = measured(
            affected_df,
            size=estimate_size_bytes(affected_df),
            low=F.min(STUDIES.key),
            high=F.max(STUDIES.key),
        )
        if not metrics["size"]:
            return None
        return _StudyFilter(
            Lookup(affected_df, metrics["size"]), metrics["low"], metrics["high"]
        )

    def _published(self, entity: Entity) -> DataFrame:
        """Return the published entities of the affected studies, with their natural keys."""
        null_descriptor_sql = "string(NULL) AS stage_meta_id"
        if entity == STUDIES:
            return self._touched.names.rows.selectExpr("*", null_descriptor_sql)
        df = self._touched.rows_of(self.base[entity.table])
        if entity == PROFILES:
            patient_level_sql = "patient_level = 1 AS of_patients"
            return df.selectExpr(
                *PROFILE_COLUMNS, PROFILES.key, null_descriptor_sql, patient_level_sql
            )
        if entity == PATIENTS:
            return df.selectExpr(
                STUDY, "stable_id AS patient_id", "internal_id AS patient_key"
            )
        samples_df = df.selectExpr(
            STUDY,
            "patient_id AS patient_key",
            "stable_id AS sample_id",
            "sample_type",
            "internal_id AS sample_key",
        )
        patients = self.patients.select("patient_key", "patient_id")
        return patients.join(samples_df, ["patient_key"]).drop("patient_key")
