"""Registry of the studies, patients, samples and profiles in a queue of change sets.

Publishing, validation and analysis share two filters on staged rows:

* ``live``: the row's change set is admitted for its study.
* ``placed``: the row is admitted, and its sample is known as of its change set's queue position
  (``turn``).
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.text import non_empty
from cohortmill.operators.concurrency import computed_once
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing.admission import (
    IS_ADMITTED,
    DECLARES_STUDY,
    STUDY,
    Admission,
    get_finished_change_sets,
    build_publish_queue,
)

# Columns that a staged row inherits from its descriptor.
LINEAGE_COLUMNS = ("stage_meta_id", "change_set_id", STUDY, "turn")
PROFILE_COLUMNS = (STUDY, "stable_id", "genetic_alteration_type", "datatype")

_DESCRIPTOR_NUMBER_COLUMN = "_descriptor"
_SMALL_DESCRIPTOR_TABLE_BYTES = 2**20
_DECLARES_PROFILE = """map_contains_key(other, 'profile_name') AND stable_id != '' AND datatype != ''
    AND genetic_alteration_type NOT IN ('', 'CLINICAL', 'CANCER_TYPE')"""


@dataclass(frozen=True)
class Entity:
    """An entity type's table, natural key and surrogate key. Each entity is inserted only once."""

    table: str
    identity: tuple[str, ...]
    key: str


STUDIES = Entity("cancer_study", (STUDY,), "cancer_study_id")
PATIENTS = Entity("patient", (STUDY, "patient_id"), "patient_key")
SAMPLES = Entity("sample", (STUDY, "patient_id", "sample_id"), "sample_key")
PROFILES = Entity("genetic_profile", (STUDY, "stable_id"), "genetic_profile_id")


def join_known_entities(
    rows: DataFrame, entities: Lookup, on: tuple[str, ...]
) -> DataFrame:
    """Join rows to the matching entities introduced at or before each row's queue position."""
    return entities.join(rows, on).where("since <= turn").drop("since")


def prune_descriptors(descriptors: Lookup, rows: DataFrame) -> Lookup:
    """Drop descriptors that the staged rows don't reference, unless the lookup is already small.

    Most descriptors belong to other tables.
    """
    if descriptors.size <= _SMALL_DESCRIPTOR_TABLE_BYTES:
        return descriptors
    referenced_ids = rows.select("stage_meta_id").distinct().hint("merge")
    return Lookup.of(
        descriptors.rows.join(referenced_ids, "stage_meta_id", "left_semi")
    )


class SubjectCounts:
    """Staged row counts per descriptor and subject (patient or sample), computed at most once."""

    def __init__(
        self,
        rows: DataFrame,
        subject_columns: tuple[str, ...],
        origin: Self | None = None,
    ):
        self._rows = rows
        self.subject = subject_columns
        self._origin = origin

    def with_column(self, name: str, value: Column) -> Self:
        """Return a copy with a column added or replaced, reusing this instance's counts.

        The column must not be a descriptor or subject key.
        """
        return type(self)(self._rows.withColumn(name, value), self.subject, origin=self)

    @computed_once
    def numbers(self) -> Lookup:
        """A numeric id per referenced descriptor, replacing its long id to reduce shuffle size."""
        if self._origin:
            return self._origin.numbers
        referenced_ids = self._tallies.select("stage_meta_id").distinct()
        return Lookup.of(
            referenced_ids.withColumn(
                _DESCRIPTOR_NUMBER_COLUMN, F.monotonically_increasing_id()
            )
        )

    @property
    def counts(self) -> DataFrame:
        """The row count (``_uses``) per descriptor and subject."""
        return self._numbered(self._tallies)

    def join(self, lineage: Lookup, entities: Lookup) -> DataFrame:
        """Join the rows to their descriptors and to the known entities matching their subject.

        Unless both lookups can be broadcast, they are joined to the distinct descriptors and
        subjects of the rows, so that the rows themselves are shuffled at most once. If the
        referenced descriptors can be broadcast, a numeric id replaces their columns in the shuffle.
        """
        join_keys = (STUDY, *self.subject)
        if lineage.fits_broadcast and entities.fits_broadcast:
            return join_known_entities(
                lineage.join(self._rows, ["stage_meta_id"]), entities, join_keys
            )
        descriptors = self._mentioning(lineage)
        if not descriptors.fits_broadcast or _has_duplicate_descriptors(descriptors):
            counts_with_lineage = checkpoint(
                descriptors.join(self.counts, [self._descriptor])
            )
            return self._pair(
                join_known_entities(counts_with_lineage, entities, join_keys)
            ).drop(_DESCRIPTOR_NUMBER_COLUMN)
        matches = join_known_entities(
            self._with_turn(descriptors), entities, join_keys
        ).drop(STUDY, "turn")
        return descriptors.join(self._pair(matches), [self._descriptor]).drop(
            _DESCRIPTOR_NUMBER_COLUMN
        )

    def of_known(self, lineage: Lookup, subjects: Lookup) -> DataFrame:
        """Like :meth:`join`, for distinct subjects with no other columns than study and ``since``.

        Such a join only filters the rows. If few referenced subjects are unknown, those are
        broadcast for an anti join instead, which avoids shuffling the rows.
        """
        if lineage.fits_broadcast and subjects.fits_broadcast:
            return self.join(lineage, subjects)
        if (descriptors := self._mentioning(lineage)).fits_broadcast:
            join_keys = ["stage_meta_id", *self.subject]
            joined = subjects.join(
                self._with_turn(descriptors), [STUDY, *self.subject], "left"
            )
            unmatched = joined.where("since IS NULL OR since > turn")
            descriptor_ids = descriptors.select(
                "stage_meta_id", _DESCRIPTOR_NUMBER_COLUMN
            )
            unmatched_keys = Lookup.of(
                descriptor_ids.join(unmatched, [self._descriptor]).select(*join_keys)
            )
            if unmatched_keys.fits_broadcast:
                matched = unmatched_keys.join(
                    self._rows.dropna(subset=join_keys), join_keys, "left_anti"
                )
                return descriptors.join(matched, ["stage_meta_id"]).drop(
                    _DESCRIPTOR_NUMBER_COLUMN
                )
        return self.join(lineage, subjects)

    @property
    def _descriptor(self) -> str:
        """The descriptor join key. Uses the numeric id if it can be added without a shuffle."""
        return (
            _DESCRIPTOR_NUMBER_COLUMN
            if self.numbers.fits_broadcast
            else "stage_meta_id"
        )

    @computed_once
    def _tallies(self) -> DataFrame:
        """The checkpointed counts, sorted within partitions for better compression."""
        if self._origin:
            return self._origin._tallies
        group_keys = ["stage_meta_id", *self.subject]
        counts = self._rows.groupBy(*group_keys).agg(F.expr("count(*) AS _uses"))
        return checkpoint(counts.sortWithinPartitions(*group_keys))

    def _numbered(self, rows: DataFrame) -> DataFrame:
        if not self.numbers.fits_broadcast:
            return rows
        return self.numbers.join(rows, ["stage_meta_id"]).drop("stage_meta_id")

    def _mentioning(self, lineage: Lookup) -> Lookup:
        """Return the descriptors in ``lineage`` that the rows reference, with their numeric ids."""
        return Lookup.of(self.numbers.join(lineage.rows, ["stage_meta_id"]))

    def _with_turn(self, descriptors: Lookup) -> DataFrame:
        return descriptors.select(self._descriptor, STUDY, "turn").join(
            self.counts, [self._descriptor]
        )

    def _pair(self, matches: DataFrame) -> DataFrame:
        join_keys = [self._descriptor, *self.subject]
        lookup_with_counts = Lookup.of(matches)
        lookup = lookup_with_counts.select(*matches.drop("_uses").columns)
        if lookup.fits_broadcast:
            return lookup.join(self._numbered(self._rows), join_keys)
        return lookup_with_counts.join(
            self._numbered(self._rows), join_keys, uses="_uses"
        ).drop("_uses")


def _has_duplicate_descriptors(descriptors: Lookup) -> bool:
    return (
        not descriptors.rows.groupBy(_DESCRIPTOR_NUMBER_COLUMN)
        .count()
        .where("count > 1")
        .isEmpty()
    )


def join_subjects(
    rows: DataFrame, lineage: Lookup, entities: Lookup, subject_columns: tuple[str, ...]
) -> DataFrame:
    """Apply :meth:`SubjectCounts.join` to rows that are joined only once."""
    return SubjectCounts(rows, subject_columns).join(lineage, entities)


class EntityRegistry:
    """A dataset's entities by natural key. ``since`` is the queue position that introduces each."""

    def __init__(self, dataset: Dataset, queue: Lookup | None = None):
        self.dataset = dataset
        self.queue = (
            queue
            or build_publish_queue(
                get_finished_change_sets(dataset["change_set_log"])
            ).lookup
        )

    def enrol(self, entity: Entity, candidates: DataFrame) -> Lookup:
        """Build the registry's lookup from the candidate entities found in the queue."""
        return Lookup.of(candidates)

    @computed_once
    def admission(self) -> Admission:
        """The admission check that decides which studies each change set may publish."""
        return Admission(self.dataset["staged_meta"], self.queue)

    @computed_once
    def descriptors(self) -> Lookup:
        """The admitted descriptors, without their large property maps."""
        descriptors = self.dataset["staged_meta"].selectExpr(
            "stage_meta_id",
            "change_set_id",
            *PROFILE_COLUMNS,
            f"{DECLARES_STUDY} AS declares",
            f"{_DECLARES_PROFILE} AS names_profile",
            "coalesce(other['patient_level'] IN ('true', '1'), false) AS says_patient_level",
        )
        return Lookup.of(
            self.admission.judge(descriptors).where(IS_ADMITTED).drop("outcome")
        )

    @computed_once
    def studies(self) -> Lookup:
        """Each study, with the descriptor that declares it."""
        declarations = self.descriptors.rows.where("declares")
        return self.enrol(
            STUDIES, declarations.selectExpr(STUDY, "stage_meta_id", "turn AS since")
        )

    @computed_once
    def profiles(self) -> Lookup:
        """Each molecular profile, with the first descriptor that declares it."""
        earliest_expr = """min(struct(turn AS since, stage_meta_id, genetic_alteration_type, datatype,
            says_patient_level AS of_patients))"""
        grouped = self.descriptors.rows.where("names_profile").groupBy(
            *PROFILES.identity
        )
        profiles = grouped.agg(F.expr(f"{earliest_expr} AS first")).select(
            *PROFILES.identity, "first.*"
        )
        return self.enrol(PROFILES, profiles)

    @computed_once
    def patients(self) -> Lookup:
        """The patients that have at least one clinical value row, even if its value is null."""
        grouped = self.patient_values().groupBy(*PATIENTS.identity)
        return self.enrol(PATIENTS, grouped.agg(F.expr("min(turn) AS since")))

    @computed_once
    def samples(self) -> Lookup:
        """Each sample, from the first change set that references it for a known patient.

        That change set creates one sample per distinct SAMPLE_TYPE, or one untyped sample if it
        specifies none.
        """
        sample_refs = self._sample_mentions().selectExpr(
            *SAMPLES.identity,
            "CASE WHEN attr_id = 'SAMPLE_TYPE' THEN attr_value END AS sample_type",
            "turn AS since",
            "attr_id IS DISTINCT FROM 'SAMPLE_TYPE' AS untyped",
        )
        window = Window.partitionBy(*SAMPLES.identity).orderBy("since", "untyped")
        ranked = sample_refs.distinct().withColumn("rank", F.rank().over(window))
        return self.enrol(SAMPLES, ranked.where("rank = 1").drop("rank", "untyped"))

    @computed_once
    def sample_ids(self) -> Lookup:
        """Each study's distinct sample ids. One id may map to several samples."""
        grouped = self._sample_mentions().groupBy(STUDY, "sample_id")
        return Lookup.of(grouped.agg(F.expr("min(turn) AS since")))

    @computed_once
    def profiled_descriptors(self) -> Lookup:
        """The admitted descriptors whose profile is known, with that profile's columns."""
        profiles = self.profiles.narrow(lambda df: df.drop("stage_meta_id"))
        return Lookup.of(
            join_known_entities(self.descriptors.rows, profiles, PROFILE_COLUMNS)
        )

    @computed_once
    def mutation_mentions(self) -> SubjectCounts:
        """The staged mutations, with row counts per descriptor and sample id."""
        return SubjectCounts(get_staged_mutations(self.dataset), ("sample_id",))

    def live(
        self, rows: DataFrame, descriptors: Lookup | None = None, costly: bool = False
    ) -> DataFrame:
        """Filter staged rows to admitted descriptors (all by default), adding lineage columns."""
        lineage = (descriptors or self.descriptors).select(*LINEAGE_COLUMNS)
        return lineage.join(rows, ["stage_meta_id"], costly=costly)

    def placed(self, rows: DataFrame, descriptors: Lookup | None = None) -> DataFrame:
        """Return the admitted rows whose ``sample_id`` matches a known sample, without fan-out."""
        lineage = (descriptors or self.descriptors).select(*LINEAGE_COLUMNS)
        return SubjectCounts(rows, ("sample_id",)).of_known(lineage, self.sample_ids)

    def with_sample_turn(self, sample_aggregates: DataFrame) -> DataFrame:
        """Filter an aggregate by descriptor and ``sample_id`` to admitted rows and add ``since``.

        ``since`` is null if the sample id is never registered for the study.
        """
        admitted = self.live(sample_aggregates, costly=True)
        return self.sample_ids.join(admitted, [STUDY, "sample_id"], "left", costly=True)

    def patient_values(self) -> DataFrame:
        """Return the admitted patient-level clinical values."""
        values = self.dataset["staged_patient_values"].where(non_empty("patient_id"))
        return self.live(
            values, prune_descriptors(self.descriptors.select(*LINEAGE_COLUMNS), values)
        )

    def with_change_set(self, rows: DataFrame) -> DataFrame:
        """Add the ``change_set_id`` for each row's queue position (``turn``)."""
        return self.queue.select("turn", "change_set_id").join(rows, ["turn"])

    def _sample_mentions(self) -> DataFrame:
        values = self.dataset["staged_sample_values"].where(
            non_empty("patient_id", "sample_id")
        )
        patients = self.patients.select(*PATIENTS.identity, "since")
        lineage = self.descriptors.select(*LINEAGE_COLUMNS)
        return SubjectCounts(values, ("patient_id",)).of_known(lineage, patients)


def get_staged_mutations(dataset: Dataset) -> DataFrame:
    """Return staged mutations with the barcode as ``sample_id``, like other molecular tables."""
    return dataset["staged_maf"].withColumnRenamed("tumor_sample_barcode", "sample_id")
