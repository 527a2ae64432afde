"""The publish queue and the admission rules for the studies in each change set.

Change sets take effect in order but are processed as a batch. Each has a ``turn``, its position
in the queue, so ordering rules reduce to a minimum or a comparison on that column. A thousand
change sets therefore need the same few joins as one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import NumberedRows, number_rows
from cohortmill.sources.zone import Status, filter_by_status

STUDY = "cancer_study_identifier"

# Queue position assigned to everything that is already published.
PUBLISHED_TURN = 0
# SQL predicate on descriptors: true if the descriptor declares its study.
DECLARES_STUDY = "map_contains_key(other, 'type_of_cancer')"
# SQL predicate on outcomes: true if a change set's rows for a study are accepted for publishing.
IS_ADMITTED = "outcome IN ('introduced', 'addition')"


def get_finished_change_sets(log: DataFrame) -> DataFrame:
    """Return each fully staged change set with its earliest finish time as ``finished_at``."""
    finish_events = filter_by_status(log, Status.FINISHED_STAGING)
    return finish_events.groupBy("change_set_id").agg(
        F.expr("min(logged_at) AS finished_at")
    )


def build_publish_queue(finished: DataFrame) -> NumberedRows:
    """Assign each finished change set a queue position (``turn``), by finish time and then id."""
    return number_rows(
        finished, ["finished_at", "change_set_id"], "turn", after=PUBLISHED_TURN
    )


def get_first_half_of_queue(finished: DataFrame) -> DataFrame:
    """Return the change sets that finished at or before the approximate median finish time."""
    finish_time = F.unix_micros("finished_at")
    return finished.where(
        finish_time <= finished.agg(F.percentile_approx(finish_time, 0.5)).first()[0]
    )


class Admission:
    """Classifies each (change set, study) pair independently, given the ``published`` studies.

    The first change set that declares a study exactly once is marked ``introduced``, and later ones
    that don't declare it are marked ``addition``. All others are rejected as ``unfinished``,
    ``already_published``, ``declared_twice`` or ``unknown_study``.
    """

    def __init__(
        self, meta: DataFrame, queue: Lookup, published: DataFrame | None = None
    ):
        self._meta = meta.where(non_empty(STUDY))
        self._turns = queue.select("change_set_id", "turn")
        declarations = (
            self._turns.join(self._meta.where(DECLARES_STUDY), ["change_set_id"])
            .groupBy(STUDY, "change_set_id", "turn")
            .agg(F.expr("count(*) AS declared"))
        )
        if published is not None:
            published_declarations = published.selectExpr(
                STUDY, "NULL", f"{PUBLISHED_TURN}", "1"
            )
            declarations = declarations.union(published_declarations)
        self._declarations = Lookup.of(declarations)
        self._introductions = self._declarations.narrow(
            lambda df: df.where("declared = 1")
            .groupBy(STUDY)
            .agg(F.expr("min(turn) AS since"))
        )

    def judge(self, df: DataFrame) -> DataFrame:
        """Add ``turn`` and ``outcome`` to rows that reference a change set and a study."""
        outcome_expr = """CASE
            WHEN turn IS NULL THEN 'unfinished'
            WHEN turn = since THEN 'introduced'
            WHEN declared > 0 AND since < turn THEN 'already_published'
            WHEN declared > 1 THEN 'declared_twice'
            WHEN since < turn THEN 'addition'
            ELSE 'unknown_study'
        END"""
        declarations = self._declarations.select(STUDY, "change_set_id", "declared")
        joined = self._turns.join(df, ["change_set_id"], "left")
        joined = declarations.join(joined, [STUDY, "change_set_id"], "left", uses=df)
        joined = self._introductions.join(joined, [STUDY], "left", uses=df)
        return joined.selectExpr(
            "* EXCEPT (declared, since)", f"{outcome_expr} AS outcome"
        )

    def decisions(self) -> DataFrame:
        """Return the outcome per change set and study, with descriptor and declaration counts."""
        return self.judge(
            self._meta.groupBy("change_set_id", STUDY).agg(
                F.expr("count(*) AS descriptors"),
                F.expr(f"count_if({DECLARES_STUDY}) AS declarations"),
            )
        )


def get_latest_per_study(meta: DataFrame, log: DataFrame) -> DataFrame:
    """Return each study's most recently staged change set and its count of finished change sets."""
    finish_times = (
        filter_by_status(log, Status.FINISHED_STAGING)
        .groupBy("change_set_id")
        .agg(F.max("logged_at").alias("finished_at"))
    )
    return (
        meta.where(non_empty(STUDY))
        .select("change_set_id", STUDY)
        .distinct()
        .join(finish_times, "change_set_id")
        .groupBy(STUDY)
        .agg(
            F.max(F.struct("finished_at", "change_set_id")).alias("latest"),
            F.count("*").alias("change_sets"),
        )
        .select(STUDY, "latest.change_set_id", "latest.finished_at", "change_sets")
    )
