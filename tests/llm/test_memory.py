"""Tests for Python worker memory usage in the corpus operators."""

from unittest.mock import Mock

import pyarrow as pa

from cohortmill.llm import stages
from cohortmill.llm.batches import (
    BATCH_SETTING,
    SLICE_BYTES,
    configure_arrow_batch_size,
    slice_batches,
)
from tests.support import settings


def test_stage_input_batches_do_not_exceed_slice_size(spark, vocabulary):
    def get_max_batch_bytes(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    docs_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat(id || ' ', 1000) AS text"
    )
    with settings(spark, {BATCH_SETTING: "1000"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_SETTING) == "1000"
        spark.conf.unset(BATCH_SETTING)
        stages.tokenize(spark, docs_df, "")
        assert (
            docs_df.mapInArrow(get_max_batch_bytes, "size bigint").first().size
            <= SLICE_BYTES
        )


def test_task_releases_unused_memory_after_last_slice(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert len(list(slice_batches([pa.record_batch({"text": ["a", "b"]})] * 3))) == 3
    pool.release_unused.assert_called_once()
