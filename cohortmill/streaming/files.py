"""Helpers for streaming from Parquet folders and replaying a stored table as a file stream."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortmill.sources import storage
from cohortmill.sources.zone import LOG_TABLE, LOG_SCHEMA, Zone

# Split a large backlog into several micro-batches so that a failure reprocesses only one of them.
MAX_BATCH_BYTES = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a folder and its subfolders."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(storage.escape_glob(folder), recursiveFileLookup=True)


def read_status_log_stream(zone: Zone) -> DataFrame:
    """Read a zone's status log as a stream, even if the zone has not been written to yet."""
    storage.ensure_folder(zone.spark, zone.path(LOG_TABLE))
    return read_parquet_stream(zone.spark, zone.path(LOG_TABLE), LOG_SCHEMA)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class TableReplayer:
    """Replays a stored table as a stream in batches, to rebuild a job's state from history.

    If ``in_order_of`` names a timestamp column, rows are range-partitioned on it and the batches
    arrive in time order. Otherwise rows are hash-partitioned and arrive in arbitrary order.
    """

    def __init__(
        self, df: DataFrame, in_order_of: str | None = None, num_batches: int = 3
    ):
        self._spark = df.sparkSession
        self._root = storage.new_scratch_path(self._spark, "replay")
        self._parts = num_batches
        if in_order_of:
            event_time = F.unix_micros(in_order_of)
            percentiles = [i / num_batches for i in range(1, num_batches + 1)]
            upper_bounds = (
                df.agg(F.percentile_approx(event_time, percentiles)).first()[0] or []
            )
            batch_id = sum(
                ((event_time > bound).cast("int") for bound in upper_bounds[:-1]),
                F.lit(0),
            )
        else:
            batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
        df.withColumn("part", batch_id).write.partitionBy("part").parquet(
            f"{self._root}/waiting"
        )
        storage.ensure_folder(self._spark, f"{self._root}/inbox")
        self.stream = read_parquet_stream(self._spark, f"{self._root}/inbox", df.schema)

    def __iter__(self) -> Iterator[int]:
        """Move each non-empty batch into the stream's source folder and yield its ID."""
        for batch_id in range(self._parts):
            pending_path = f"{self._root}/waiting/part={batch_id}"
            if storage.is_folder(self._spark, pending_path):
                storage.move(
                    self._spark, pending_path, f"{self._root}/inbox/{batch_id}"
                )
                yield batch_id
