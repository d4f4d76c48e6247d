"""Exact similarity joins and frequent pair mining without a full cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.identity import set_digest
from vulnlake.operators.evaluation import repartition_for_fanout
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import with_sequence_number
from vulnlake.session import materialize

# Approximate maximum number of group members collected into a single row.
TILE_SIZE = 256

# Tolerance that stops floating-point rounding from filtering out pairs exactly at the threshold.
_EPSILON = 1e-9


def find_frequent_pairs(
    basket_items: DataFrame, min_together: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_together`` baskets.

    Infrequent items are pruned first. Each item's ``min_together - 1`` largest baskets are not
    needed to discover a frequent pair, as it also occurs in another basket. If larger than a tile,
    they are skipped during candidate generation and only probed afterwards, keeping the cost of a
    very large basket linear in its size. The rest are counted in bounded tiles, with identical
    tiles processed once and counts partially aggregated before the shuffle.

    Args:
        basket_items: Distinct ``basket`` and ``item`` pairs. Scanned twice.
        min_together: Minimum support, as a number of shared baskets.
        tile_size: Approximate maximum number of items per side of a tile.

    Returns:
        ``item_a`` < ``item_b``, the co-occurrence count ``together``, and the per-item basket
        counts ``baskets_a`` and ``baskets_b``.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = with_sequence_number(
        item_counts.filter(F.col("baskets") >= min_together), ["item"]
    )
    encoded_items = skew_join(basket_items, frequent_items, "item").select(
        "basket", "id"
    )
    items_with_size = materialize(
        skew_join(
            encoded_items,
            encoded_items.groupBy("basket").agg(F.count("*").alias("size")),
            "basket",
        )
    )

    large_baskets = items_with_size.filter(F.col("size") > tile_size)
    if large_baskets.isEmpty():
        counts = _count_pairs_in_tiles(items_with_size, tile_size)
    else:
        size_window = Window.partitionBy("id").orderBy(F.desc("size"), "basket")
        ranked = large_baskets.withColumn("place", F.row_number().over(size_window))
        deferred = ranked.filter(F.col("place") < min_together).select("basket", "id")
        remaining = items_with_size.join(deferred, ["basket", "id"], "left_anti")
        counts = _add_deferred_counts(
            materialize(_count_pairs_in_tiles(remaining, tile_size)),
            deferred,
            large_baskets,
        )

    pairs = counts.filter(F.col("together") >= min_together)
    frequent_items = frequent_items.select("id", "item", "baskets")
    for side in "ab":
        item_lookup = frequent_items.toDF(side, f"item_{side}", f"baskets_{side}")
        pairs = skew_join(pairs, item_lookup, side).drop(side)
    return pairs


def find_similar_sets(
    basket_items: DataFrame,
    min_similarity: float,
    min_size: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all basket pairs with a Jaccard similarity of at least ``min_similarity``.

    Identical baskets are deduplicated before comparison and expanded again at the end. Two similar
    sets must overlap in their rarest items (prefix filtering; Bayardo et al., "Scaling Up All
    Pairs Similarity Search", 2007), so frequent items do not generate candidates.

    Args:
        basket_items: Distinct ``basket`` and ``item`` pairs. Scanned twice.
        min_similarity: Minimum ratio of intersection size to union size, in (0, 1].
        min_size: Baskets with fewer items are excluded.
        tile_size: Approximate maximum number of identical baskets collected into one row.

    Returns:
        ``basket_a`` < ``basket_b``, the intersection size ``shared``, and ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    item_bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("item"), 64)
    )
    baskets = materialize(
        basket_items.groupBy("basket")
        .agg(
            F.count("*").alias("size"),
            set_digest("item").alias("content"),
            F.bit_xor(item_bitmask).alias("bitmap"),
        )
        .filter(F.col("size") >= min_size)
    )
    distinct_sets = baskets.groupBy("content", "size", "bitmap").agg(
        F.min("basket").alias("basket"), F.count("*").alias("copies")
    )
    items = skew_join(basket_items, distinct_sets, "basket").select(
        "content", "size", "bitmap", "item"
    )
    frequencies = items.groupBy("item").agg(F.count("*").alias("frequency"))
    items = materialize(skew_join(items, frequencies, "item"))

    scored_pairs = _count_overlaps(
        _generate_prefix_candidates(items, min_similarity), items
    )
    exact_matches = distinct_sets.filter(F.col("copies") > 1).select(
        "content", "content", "size", F.lit(1.0)
    )
    pairs = scored_pairs.filter(F.col("similarity") >= min_similarity).union(
        exact_matches
    )

    baskets_with_counts = skew_join(
        baskets, distinct_sets.select("content", "copies"), "content"
    )
    tiles = _build_tiles(
        baskets_with_counts, "content", "basket", F.col("copies"), tile_size
    )
    for side in "ab":
        pairs = skew_join(pairs, tiles.toDF(side, f"tile_{side}"), side)
    return (
        repartition_for_fanout(pairs)
        .withColumn("first", F.explode("tile_a"))
        .withColumn("second", F.explode("tile_b"))
        .filter((F.col("a") != F.col("b")) | (F.col("first") < F.col("second")))
        .select(
            F.least("first", "second").alias("basket_a"),
            F.greatest("first", "second").alias("basket_b"),
            "shared",
            "similarity",
        )
    )


def find_one_edit_pairs(
    names: DataFrame, other_names: DataFrame, group_col: str
) -> DataFrame:
    """Find ``name`` and ``other_name`` pairs with the same ``group_col`` and an edit distance of 1.

    Each name gets a blocking key for every character and every insertion point, built from the
    prefix and suffix around it. Two names share a key exactly when they differ at most at that
    position, so block size is bounded by the alphabet size even if many names share a prefix.
    Candidate generation shuffles only hashes. The few candidates are then verified by Levenshtein
    distance.
    """
    name = F.col("name")
    split_pos = F.col("cut")
    length = F.length("name")
    digest = F.xxhash64(group_col, name)
    blocking_key = F.xxhash64(
        group_col,
        F.left(name, F.floor(split_pos / 2)),
        F.substr(name, F.ceil(split_pos / 2) + 1),
    )

    def generate_keys(df: DataFrame, side: str) -> DataFrame:
        split_positions = F.explode(F.sequence(F.lit(0), 2 * length))
        return (
            df.withColumn(side, digest)
            .withColumn("cut", split_positions)
            .select(blocking_key.alias("key"), side)
        )

    # Key generation is quadratic in name length, so first prune names whose length rules out a match.
    valid_lengths = other_names.select(
        group_col, F.explode(F.sequence(length - 1, length + 1)).alias("size")
    ).distinct()
    eligible_names = skew_join(
        names.withColumn("size", length),
        valid_lengths,
        [group_col, "size"],
        "left_semi",
    )
    # Force a sort-merge join: Spark underestimates the exploded keys and might broadcast them.
    candidates = generate_keys(eligible_names, "a").join(
        generate_keys(other_names, "b").hint("merge"), "key"
    )
    return (
        candidates.select("a", "b")
        .distinct()
        .join(names.select(digest.alias("a"), group_col, name), "a")
        .join(
            other_names.select(digest.alias("b"), group_col, name.alias("other_name")),
            ["b", group_col],
        )
        .filter(F.levenshtein("name", "other_name", 1) == 1)
        .select(group_col, "name", "other_name")
    )


def _build_tiles(
    df: DataFrame, group_col: str, member_col: str, group_size: Column, tile_size: int
) -> DataFrame:
    """Hash-bucket each group's members into sorted ``tile`` arrays of up to roughly ``tile_size``."""
    bucket = F.pmod(F.xxhash64(member_col), F.ceil(group_size / tile_size))
    tiles = df.groupBy(group_col, bucket).agg(
        F.sort_array(F.collect_list(member_col)).alias("tile")
    )
    return tiles.select(group_col, "tile")


def _count_pairs_in_tiles(items_with_size: DataFrame, tile_size: int) -> DataFrame:
    tiles = _build_tiles(items_with_size, "basket", "id", F.col("size"), tile_size)
    tile_pairs = skew_join(
        tiles.toDF("basket", "left"), tiles.toDF("basket", "right"), "basket"
    )
    return (
        repartition_for_fanout(tile_pairs.groupBy("left", "right").count())
        .withColumn("a", F.explode("left"))
        .withColumn("b", F.explode("right"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
    )


def _add_deferred_counts(
    counts: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add to each candidate pair's count the shared baskets in which either item was deferred."""
    both_directions = F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("partner")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("partner")),
    )
    partner_items = large_baskets.select("basket", F.col("id").alias("partner"))
    shared_baskets = (
        skew_join(counts.select("a", "b", F.inline(both_directions)), deferred, "id")
        .join(partner_items, ["basket", "partner"], "left_semi")
        .select("a", "b", "basket")
        .distinct()
    )
    return (
        counts.union(shared_baskets.select("a", "b", F.lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _generate_prefix_candidates(items: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate set pairs that share a prefix item and pass the length and bitmap filters."""
    # Items in the same tier enter the prefix together, so only a per-set histogram needs sorting.
    tiered_items = items.withColumn(
        "tier", F.struct("frequency", F.pmod(F.xxhash64("item"), 64))
    )
    tier_window = Window.partitionBy("content").orderBy("tier")
    prefix_tiers = (
        tiered_items.groupBy("content", "size", "tier")
        .count()
        .withColumn("rarer", F.sum("count").over(tier_window) - F.col("count"))
        .filter(F.col("rarer") <= F.col("size") * (1 - min_similarity + _EPSILON))
        .select("content", "tier", "rarer")
    )
    prefixes = skew_join(
        tiered_items.filter(F.col("frequency") > 1), prefix_tiers, ["content", "tier"]
    )

    # Maximum symmetric difference as a fraction of the combined set sizes. It also bounds the
    # fraction of the smaller set missing from the larger, so the smaller can use a shorter prefix.
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity) + _EPSILON
    short_prefixes = prefixes.filter(F.col("rarer") <= F.col("size") * max_diff_ratio)
    smaller, larger = (
        df.select("item", "content", "size", "bitmap").toDF(
            "item", side, f"size_{side}", f"bitmap_{side}"
        )
        for side, df in (("a", short_prefixes), ("b", prefixes))
    )
    # Each unshared item flips one bit, so Hamming distance is a lower bound on the symmetric difference.
    hamming_distance = F.bit_count(F.col("bitmap_a").bitwiseXOR(F.col("bitmap_b")))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_diff_size = F.greatest(hamming_distance, size_b - size_a)
    return (
        skew_join(smaller, larger, "item")
        .filter((size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b"))))
        .filter(min_diff_size <= (size_a + size_b) * max_diff_ratio)
        .select("a", "b", (size_a + size_b).alias("sizes"))
        .distinct()
    )


def _count_overlaps(candidates: DataFrame, items: DataFrame) -> DataFrame:
    items_a, items_b = (
        items.select(F.col("content").alias(side), "item") for side in "ab"
    )
    return (
        skew_join(
            skew_join(candidates, items_a, "a"), items_b, ["b", "item"], "left_semi"
        )
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared")))
        .drop("sizes")
    )
