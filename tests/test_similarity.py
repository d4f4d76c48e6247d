"""Tests of the similarity operators against brute force, using small tiles to force splitting."""

from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import to_multiset
from tests.support.sessions import create_df
from vulnlake.operators.similarity import (
    find_frequent_pairs,
    find_one_edit_pairs,
    find_similar_sets,
)


def baskets() -> dict[str, set[str]]:
    """Generate random item sets, near-duplicates of them and a group of exact duplicates."""
    rng = Random(5)
    items = [f"i{i}" for i in range(40)]
    item_sets = [set(rng.sample(items, rng.randrange(1, 25))) for _ in range(25)]
    item_sets += [
        rng.choice(item_sets) ^ set(rng.sample(items, rng.randrange(4)))
        for _ in range(40)
    ]
    item_sets += [set(items[:10])] * 9 + [set(items[:8])]
    return {f"b{i}": item_set for i, item_set in enumerate(item_sets) if item_set}


def members(spark):
    pairs = [(name, item) for name, item_set in baskets().items() for item in item_set]
    return create_df(spark, "basket string, item string", pairs)


@pytest.mark.parametrize("min_together, tile_size", [(9, 256), (9, 4), (1, 12)])
def test_frequent_pairs_match_brute_force(spark, min_together, tile_size):
    item_counts = Counter(item for item_set in baskets().values() for item in item_set)
    pair_counts = Counter(
        pair
        for item_set in baskets().values()
        for pair in itertools.combinations(sorted(item_set), 2)
    )
    expected = {
        (a, b, n, item_counts[a], item_counts[b]): 1
        for (a, b), n in pair_counts.items()
        if n >= min_together
    }
    result_df = find_frequent_pairs(members(spark), min_together, tile_size)
    assert (
        to_multiset(
            result_df.select("item_a", "item_b", "together", "baskets_a", "baskets_b")
        )
        == expected
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    items_df = spark.range(200_000).toDF("item")
    small_baskets_df = items_df.select(
        (F.col("item") / 2).cast("int").alias("basket"), "item"
    )
    result_df = find_frequent_pairs(
        small_baskets_df.union(items_df.select(F.lit(-1), "item")), min_together=2
    )
    summary_df = result_df.groupBy(
        "together", F.col("item_b") - F.col("item_a")
    ).count()
    assert to_multiset(summary_df) == {(2, 1, 100_000): 1}


@pytest.mark.parametrize("limit, min_size", [(0.8, 8), (0.45, 1), (1.0, 3)])
def test_similar_sets_match_brute_force(spark, limit, min_size):
    eligible_baskets = sorted(
        (name, item_set)
        for name, item_set in baskets().items()
        if len(item_set) >= min_size
    )
    expected = {
        (a, b, len(x & y)): len(x & y) / len(x | y)
        for (a, x), (b, y) in itertools.combinations(eligible_baskets, 2)
        if len(x & y) / len(x | y) >= limit
    }
    result = find_similar_sets(members(spark), limit, min_size, tile_size=4).collect()
    assert len(result) == len(expected)
    assert {row[:3]: row.similarity for row in result} == expected


def test_many_sets_below_similarity_threshold_are_not_paired(spark):
    unique_items = [F.concat_ws("/", "id", F.lit(i)) for i in range(2)]
    items = F.array(*(F.lit(f"common{i}") for i in range(10)), *unique_items)
    baskets_df = spark.range(50_000).select(
        F.col("id").alias("basket"), F.explode(items).alias("item")
    )
    assert find_similar_sets(baskets_df, 0.8, 10).isEmpty()


def test_long_names_are_compared_without_truncation(spark):
    prefix = "ab" * 2500
    names_df = create_df(
        spark,
        "kind int, name string",
        [(1, prefix + suffix) for suffix in ("", "c", "dd")],
    )
    lengths_df = find_one_edit_pairs(names_df, names_df, "kind").select(
        F.length("name"), F.length("other_name")
    )
    assert to_multiset(lengths_df) == {(5000, 5001): 1, (5001, 5000): 1}


def test_one_edit_pairs_match_brute_force(spark):
    words = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("ab\U0001f600", repeat=length)
    ]

    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    names_df = create_df(
        spark, "kind int, name string", [(1, word) for word in words] + [(2, "a")]
    )
    expected = {
        (1, a, b): 1
        for a, b in itertools.permutations(words, 2)
        if is_one_edit_apart(a, b)
    }
    assert to_multiset(find_one_edit_pairs(names_df, names_df, "kind")) == expected
