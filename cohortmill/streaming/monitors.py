"""Incrementally updated reports on the status log and on staged mutations.

Each monitor maintains a streaming aggregation with order-independent measures, so late rows are
always included and must not be dropped by a watermark. The aggregates are kept in the state store,
where a micro-batch updates only its own keys; reports read them through Spark's state data source.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.dataset import Dataset
from cohortmill.functions.text import to_sql_literals, non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import measured
from cohortmill.publishing.admission import STUDY
from cohortmill.session import configure_state_store
from cohortmill.sources import storage
from cohortmill.sources.commits import commit, get_latest_commit
from cohortmill.sources.zone import (
    Status,
    Zone,
    empty_table,
    new_run_id,
    filter_by_status,
)
from cohortmill.streaming.files import run_available_now

_STATUSES = f"array({to_sql_literals(*Status)})"


class Monitor(ABC):
    """A streaming aggregation over ``stream`` whose state is stored in ``zone``."""

    def __init__(self, stream: DataFrame, zone: Zone):
        self.stream = stream
        self.zone = zone
        self._checkpoint = zone.path(f"monitors/{type(self).__name__}")

    @abstractmethod
    def aggregate(self) -> DataFrame:
        """Return the aggregation: grouping columns first, then plain min, max, sum or count."""

    def catch_up(self) -> None:
        """Process the rows that have arrived since the last call."""
        configure_state_store(self.zone.spark)
        run_available_now(
            self.aggregate().writeStream.format("noop").outputMode("update"),
            self._checkpoint,
        )

    def state(self) -> DataFrame:
        """Return the aggregation state as of the last committed micro-batch."""
        spark, agg_df = self.zone.spark, self.aggregate()
        if not storage.glob_files(
            spark, f"{storage.escape_glob(self._checkpoint)}/commits/[0-9]*"
        ):
            return empty_table(spark, agg_df.schema)
        state_df = spark.read.format("statestore").load(self._checkpoint)
        value_schema = agg_df.schema[
            len(state_df.schema["key"].dataType) :
        ].toNullable()
        renamed_df = state_df.select(
            "key", F.col("value").cast(value_schema).alias("value")
        )
        return renamed_df.select("key.*", "value.*").toDF(*agg_df.columns)


class StatusMonitor(Monitor):
    """Tracks each change set's current status and materializes it for progress queries."""

    TABLE = "change_set_status"
    SCHEMA = (
        "change_set_id string, status string, updated_at timestamp, first_seen_at timestamp, "
        "publish_attempts bigint"
    )

    def __init__(self, stream: DataFrame, zone: Zone):
        super().__init__(stream, zone)
        self._store = Zone(zone.spark, zone.path("status_board"))

    def aggregate(self) -> DataFrame:
        # Give each publish attempt its own state key, to count attempts without a list per key.
        attempt_sql = (
            f"CASE WHEN status = '{Status.STARTED_PUBLISHING}' THEN logged_at END"
        )
        return (
            self.stream.selectExpr(
                "*",
                f"array_position({_STATUSES}, status) AS rank",
                f"{attempt_sql} AS attempt",
            )
            .where("rank > 0")
            .groupBy("change_set_id", "attempt")
            .agg(
                F.expr("max(struct(logged_at, rank, status)) AS latest"),
                F.expr("min(logged_at) AS first_seen_at"),
            )
        )

    def catch_up(self) -> None:
        super().catch_up()
        status_df = (
            self.state()
            .groupBy("change_set_id")
            .agg(
                F.expr("max(latest).status AS status"),
                F.expr("max(latest).logged_at AS updated_at"),
                F.expr("min(first_seen_at) AS first_seen_at"),
                F.expr("count(attempt) AS publish_attempts"),
            )
        )
        (version, _), run_id = get_latest_commit(self._store), new_run_id()
        self._store.append(self.TABLE, status_df, run_id)
        commit(self._store, version, {"run": run_id})

    def report(self) -> DataFrame:
        """Return the stored status table. Timestamp ties resolve to the later lifecycle status."""
        _, commit_record = get_latest_commit(self._store)
        run_ids = [commit_record["run"]] if commit_record else []
        return self._store.read(self.TABLE, self.SCHEMA, run_ids).drop("run")


class StepDurationMonitor(Monitor):
    """Tracks the duration of each change set's staging, validation and publishing steps."""

    def aggregate(self) -> DataFrame:
        # A late start event can change which finish ends a step, so group by every finish time.
        finished_at_sql = "CASE WHEN startswith(status, 'FINISHED_') THEN logged_at END"
        return (
            self.stream.selectExpr("*", f"{finished_at_sql} AS finished_at")
            .groupBy("change_set_id", "status", "finished_at")
            .agg(
                F.expr("min(logged_at) AS earliest"), F.expr("max(logged_at) AS latest")
            )
        )

    def report(self, threshold_minutes: int = 30) -> DataFrame:
        """Return the duration and overdue flag of each started step.

        Unfinished steps are checked against the latest timestamp in the log.
        """
        state_df, metrics = measured(
            self.state(), now=F.expr("coalesce(max(unix_micros(latest)), 0)")
        )
        step_events = state_df.where(f"array_contains({_STATUSES}, status)").selectExpr(
            "*", "substring_index(status, '_', -1) AS step"
        )
        key_cols = ["change_set_id", "step"]
        start_events = step_events.where("finished_at IS NULL").selectExpr(
            *key_cols, "earliest AS started_at"
        )
        finish_events = step_events.where("finished_at IS NOT NULL").select(
            *key_cols, "finished_at"
        )
        start_sql = "unix_micros(started_at)"
        finish_sql = "unix_micros(finished_at)"
        threshold_micros = threshold_minutes * 60 * 10**6
        return (
            Lookup.of(start_events)
            .join(finish_events, key_cols)
            .unionByName(start_events, allowMissingColumns=True)
            .groupBy(*key_cols, "started_at")
            .agg(
                F.expr(
                    "min(finished_at) FILTER (WHERE finished_at >= started_at) AS finished_at"
                )
            )
            .selectExpr(
                "*",
                f"({finish_sql} - {start_sql}) / 1e6 AS duration_seconds",
                f"coalesce({finish_sql}, {metrics['now']}) - {start_sql} > {threshold_micros} AS is_overdue",
            )
        )


class ThroughputMonitor(Monitor):
    """Tracks the number and data volume of change sets that finish staging each day."""

    def aggregate(self) -> DataFrame:
        # A late row can move a change set to an earlier day, so group by day only in the report.
        finish_events = filter_by_status(self.stream, Status.FINISHED_STAGING)
        return finish_events.groupBy("change_set_id").agg(
            F.expr("min(logged_at) AS finished_at")
        )

    def report(self, dataset: Dataset) -> DataFrame:
        """Return one row per UTC day, regardless of the session time zone."""
        mutation_counts = dataset["staged_maf"].groupBy("stage_meta_id").count()
        volumes = (
            dataset["staged_meta"]
            .join(mutation_counts, "stage_meta_id", "left")
            .groupBy("change_set_id")
            .agg(F.expr("count(*) AS descriptors"), F.expr("sum(count) AS maf_rows"))
        )
        epoch_seconds = "unix_seconds(finished_at)"
        return (
            self.state()
            .join(volumes, "change_set_id", "left")
            .groupBy(
                F.expr(
                    f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, 86400)) AS day_start"
                )
            )
            .agg(
                F.expr("count(*) AS change_sets"),
                F.expr("coalesce(sum(descriptors), 0) AS descriptors"),
                F.expr("coalesce(sum(maf_rows), 0) AS maf_rows"),
            )
        )


class MutatedSamplesMonitor(Monitor):
    """Tracks running counts of mutation rows and mutated samples per study and gene.

    ``staged_meta`` must contain the descriptor of every row in the stream.
    """

    COLUMNS = ("stage_meta_id", "hugo_symbol", "tumor_sample_barcode")

    def __init__(self, stream: DataFrame, zone: Zone, staged_meta: DataFrame):
        super().__init__(stream, zone)
        mutation_descriptors = staged_meta.where(
            non_empty(STUDY) & F.expr("genetic_alteration_type = 'MUTATION_EXTENDED'")
        )
        self._descriptors = Lookup.of(
            mutation_descriptors.select("stage_meta_id", STUDY)
        )

    def aggregate(self) -> DataFrame:
        # Include the sample in the key so frequently mutated genes don't skew the state partitions.
        mutations = self.stream.where(non_empty("hugo_symbol", "tumor_sample_barcode"))
        mutations_with_study = self._descriptors.join(mutations, ["stage_meta_id"])
        return mutations_with_study.groupBy(
            STUDY, "hugo_symbol", "tumor_sample_barcode"
        ).count()

    def report(self) -> DataFrame:
        """Return the counts as of the last committed micro-batch."""
        by_gene = self.state().groupBy(STUDY, "hugo_symbol")
        return by_gene.agg(
            F.expr("sum(count) AS maf_rows"), F.expr("count(*) AS mutated_samples")
        )
