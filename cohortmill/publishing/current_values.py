"""Maintain the latest value per patient and attribute, for consumers that don't need history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import non_empty
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint
from cohortmill.publishing.admission import STUDY
from cohortmill.publishing.roster import EntityRegistry
from cohortmill.sources.change_sets import ChangeSets, only
from cohortmill.sources.commits import commit, get_latest_commit
from cohortmill.sources.zone import LOG_TABLE, LOG_SCHEMA, Status, Zone, new_run_id

_TABLE = "current_patient_value"
_KEY = (STUDY, "patient_id", "attr_id")
_SCHEMA = (
    f"{STUDY} string, patient_id string, attr_id string, "
    "latest struct<finished_at: timestamp, change_set_id: string, attr_value: string>, "
    "versions bigint"
)


class CurrentValuesTable(Zone):
    """A merge-on-read table: each upsert appends only its changes, and readers merge the runs."""

    def upsert(
        self, registry: EntityRegistry, change_sets: ChangeSets | None = None
    ) -> int:
        """Apply the given change sets, by default all, and return the number of rows written.

        Already applied change sets are skipped. The latest takes precedence regardless of the order
        they are applied in. Within one, the maximum value is kept, or null if all values are null.
        """
        version, manifest = get_latest_commit(self)
        run_ids = manifest.get("runs", [])
        applied = self.read(LOG_TABLE, LOG_SCHEMA, run_ids)
        selected = only(registry.queue.rows, change_sets)
        pending = checkpoint(selected.join(applied, "change_set_id", "left_anti"))
        if pending.isEmpty():
            return 0

        descriptors = registry.descriptors.rows.join(pending, ["turn", "change_set_id"])
        patient_values = registry.dataset["staged_patient_values"].where(
            non_empty("patient_id")
        )
        latest_expr = "struct(finished_at, change_set_id, attr_value) AS latest"
        changes = (
            Lookup.of(
                descriptors.select(
                    "stage_meta_id", STUDY, "finished_at", "change_set_id"
                )
            )
            .join(patient_values, ["stage_meta_id"])
            .groupBy(*_KEY, "finished_at", "change_set_id")
            .agg(F.max("attr_value").alias("attr_value"))
            .selectExpr(*_KEY, latest_expr, "1L AS versions")
        )
        run_id = new_run_id()
        rows_written = self.append(_TABLE, changes, run_id, count=F.count("*"))["count"]
        self.mark(pending, Status.FINISHED_PUBLISHING, run_id)
        commit(self, version, {"runs": [*run_ids, run_id]})
        return rows_written

    def compact(self) -> None:
        """Compact all runs into one, dropping superseded values, so readers can skip the merge."""
        (version, manifest), run_id = get_latest_commit(self), new_run_id()
        if len(manifest.get("runs", [])) > 1:
            self.append(_TABLE, self._merged(manifest["runs"]), run_id)
            self.append(
                LOG_TABLE,
                self.read(LOG_TABLE, LOG_SCHEMA, manifest["runs"]).drop("run"),
                run_id,
            )
            commit(self, version, {"runs": [run_id]})

    def table(self) -> DataFrame:
        """Return the current values, each with its source change set and version count."""
        merged = self._merged(get_latest_commit(self)[1].get("runs", []))
        return merged.select(
            *_KEY, "latest.attr_value", "latest.change_set_id", "versions"
        )

    def _merged(self, run_ids: list[str]) -> DataFrame:
        stored = self.read(_TABLE, _SCHEMA, run_ids).drop("run")
        if len(run_ids) < 2:
            return stored
        return stored.groupBy(*_KEY).agg(
            F.max("latest").alias("latest"), F.sum("versions").alias("versions")
        )
