"""A fixed-size Bloom filter, built and applied with Spark's built-in functions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.materialize import checkpoint

_WORD_BITS = 20
_BITS_PER_KEY = 3


def apply_bloom_filter(
    facts_df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``facts_df``, without shuffling it, to rows whose ``on`` key may be in ``keys_df``.

    Matching rows are always kept. Each key sets a few bits in one of 2^20 words, so the broadcast
    has at most that many rows. The false positive rate is about 6% at ten million keys, and
    approaches 100% with many more.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts_df.schema[key].dataType) for key in on)
    )
    word_index = key_hash.bitwiseAND(2**_WORD_BITS - 1)
    bit_positions = (
        F.shiftright(key_hash, _WORD_BITS + 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_df = checkpoint(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return facts_df.join(F.broadcast(bloom_df), might_contain, "left_semi")
