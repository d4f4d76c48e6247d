"""A Bloom filter that drops unmatched rows before a join's shuffle.

Spark injects a runtime Bloom filter only when the other side is small and has a selective
predicate. This one uses built-in functions and accepts any DataFrame as the build side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets this many bits of one 64-bit word. With four keys per word, the false positive rate
# is about 0.5%.
_BITS_PER_KEY = 5
_KEYS_PER_WORD = 4

# Capped because the filter is sent with every task. Excess keys only raise the false positive rate.
MAX_WORDS = 1 << 21


def bloom_might_contain(
    value: Column, keys: DataFrame, max_words: int = MAX_WORDS
) -> Column:
    """Test whether ``value`` is in ``keys``, with rare false positives and no false negatives.

    ``keys`` must have a single column of the same type as ``value``.
    """
    key = F.col(keys.columns[0])
    (num_keys,) = keys.select(F.approx_count_distinct(key)).first()
    num_words = min(num_keys // _KEYS_PER_WORD + 1, max_words)

    def word_index(column: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 6 * _BITS_PER_KEY) % num_words

    def bitmask(column: Column) -> Column:
        offsets = (
            F.shiftright(F.xxhash64(column), 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        one = F.lit(1).cast("bigint")
        masks = (
            F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        )
        return reduce(Column.bitwiseOR, masks)

    zeros = keys.sparkSession.range(num_words).select(
        "id", F.lit(0).cast("bigint").alias("bits")
    )
    words = (
        zeros.union(keys.select(word_index(key), bitmask(key)))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
        .select(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"])
    )
    return F.get(words.scalar(), word_index(value).cast("int")).bitwiseAND(
        bitmask(value)
    ) == bitmask(value)


def bloom_prefilter(df: DataFrame, build_df: DataFrame, join_key: str) -> DataFrame:
    """Filter out most rows of ``df`` that an inner join with ``build_df`` would shuffle and drop.

    ``build_df`` is best materialised. If it is small enough for Spark to broadcast, the join needs
    no shuffle and ``df`` is returned unchanged.
    """
    session = build_df.sparkSession._jsparkSession
    size_bytes = build_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        int(str(size_bytes))
        <= session.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return df
    return df.filter(bloom_might_contain(F.col(join_key), build_df.select(join_key)))
