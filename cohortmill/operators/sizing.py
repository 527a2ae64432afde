"""Task sizing based on the in-memory size of rows.

Spark sizes tasks by compressed bytes. Study data compresses tenfold or more, so sorting or grouping
one such partition can take gigabytes. Scaling the task count with the data avoids this.
"""

import math

from pyspark.sql import SparkSession

TASK_BYTES_SETTING = "spark.cohortmill.taskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20
_MIN_TASK_BYTES = 2**20


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target in-memory data size per task, in bytes."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimate_num_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for ``size_bytes`` in memory, using all cores given enough data."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return max(math.ceil(size_bytes / get_task_bytes(spark)), min_tasks, 1)
