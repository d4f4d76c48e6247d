"""Near-duplicate document clustering with SimHash fingerprints.

By the pigeonhole principle, fingerprints within Hamming distance ``d`` match on at least one of any
``d + 1`` disjoint bit bands. This partitions the self-join into independent buckets, each of which
is joined within a task using a binary trie.
"""

from __future__ import annotations

import itertools
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vulnlake.llm.documents import document_key, apply_text_udf, unique_column_name
from vulnlake.llm.hamming_trie import find_spanning_edges
from vulnlake.operators.graphs import Graph, weakly_connected_components
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize

_SEED = 42
_HASH_BATCH_SIZE = 2**16 - 1
_ROWS_PER_SHARD = 250_000
_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    trie_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Null texts and texts
    without words have fingerprint 0 and are clustered normally. Rows with a null ID are clustered
    too; ``component_id`` is null only if every ID in the cluster is null. Rows with duplicate IDs
    are each clustered by their own text. Other columns are ignored, and empty input gives an empty
    result.

    Args:
        docs: The input documents.
        shingle_words: Number of words per shingle. See :func:`fingerprint`.
        max_distance: Maximum Hamming distance between directly connected fingerprints.
        trie_size: Buckets with more fingerprints than this are split further. Limits the work per
            task and does not affect the result.
    """
    fingerprints, components = _compute_components(
        docs, shingle_words, max_distance, trie_size
    )
    component_ids = _select_representatives(components).select(
        "component", F.col("document.doc_id").alias("component_id")
    )
    labeled_components = skew_join(
        components.drop("document"), component_ids, "component"
    )
    return skew_join(fingerprints, labeled_components, "fingerprint").select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    trie_size: int = 2048,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, as defined by :func:`cluster_near_duplicates`.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then arbitrarily.
    """
    _, components = _compute_components(docs, shingle_words, max_distance, trie_size)
    join_key = unique_column_name(docs, "document")
    representatives = _select_representatives(components).select(
        F.col("document").alias(join_key)
    )
    return (
        docs.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(representatives, join_key)
        .drop(join_key)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of
    ``shingle_words`` words, or the whole text if shorter, is joined with spaces and hashed with
    XXH64. An output bit is set if it is set in more than half of the shingle hashes.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Build spanning edges (``src``, ``dst``) for distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        bucket_ids = shard["group"].to_numpy()
        shard_fingerprints = shard["fingerprint"].to_numpy()
        return pa.table(
            list(find_spanning_edges(bucket_ids, shard_fingerprints, max_distance)),
            ["src", "dst"],
        )

    bucketed = _build_candidate_buckets(fingerprints, max_distance + 1, trie_size)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(num_partitions, math.ceil(bucketed.count() / _ROWS_PER_SHARD))
    return bucketed.groupBy(F.pmod("group", F.lit(num_shards))).applyInArrow(
        find_shard_edges, "src long, dst long"
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int, trie_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the ``component`` and min ``document`` per fingerprint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash = apply_text_udf(
        "long", lambda: partial(fingerprint, shingle_words=shingle_words)
    )
    fingerprints = materialize(
        docs.select(document_key(), simhash.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(_min_document())
    )
    edges = materialize(
        build_fingerprint_edges(distinct_fingerprints, max_distance, trie_size)
    )
    graph = Graph(distinct_fingerprints.withColumnRenamed("fingerprint", "id"), edges)
    return fingerprints, materialize(
        weakly_connected_components(graph).withColumnRenamed("id", "fingerprint")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(_min_document())


def _min_document() -> Column:
    nulls_last = F.struct(F.col("document.doc_id").isNull(), "document")
    return F.min(nulls_last)["document"].alias("document")


def _build_candidate_buckets(
    fingerprints: DataFrame, num_bands: int, trie_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several buckets so that near-duplicates share a ``group``.

    Fingerprints in a bucket match on the bits of a mask. Oversized buckets, caused by a large
    corpus or many near-duplicates, are split again on the bits that vary within them.
    """
    mask = F.col("mask")
    varying_bits = F.col("varying")
    bucket_id = F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))
    initial_masks = [sum(_BIT_MASKS[band::num_bands]) for band in range(num_bands)]
    pending = fingerprints.withColumn("masks", F.lit(initial_masks).cast("array<long>"))
    completed_dfs = []
    while True:
        bucketed = pending.select("fingerprint", F.explode("masks").alias("mask"))
        bucketed = bucketed.withColumn("group", bucket_id)
        oversized_buckets = materialize(
            bucketed.groupBy("group", "mask")
            .agg(
                F.count("*").alias("size"),
                F.bit_or("fingerprint")
                .bitwiseXOR(F.bit_and("fingerprint"))
                .alias("varying"),
            )
            .filter(
                (F.col("size") > trie_size) & (F.bit_count(varying_bits) >= num_bands)
            )
            .select(
                "group", _split_bit_masks(varying_bits, mask, num_bands).alias("masks")
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union, completed_dfs, bucketed.select("group", "fingerprint")
            )
        with_masks = materialize(
            skew_join(bucketed.drop("mask"), oversized_buckets, "group", "left")
        )
        completed_dfs.append(
            with_masks.filter(F.col("masks").isNull()).select("group", "fingerprint")
        )
        pending = with_masks.filter(F.col("masks").isNotNull())


def _split_bit_masks(
    varying_bits: Column, fixed_bits: Column, num_bands: int
) -> Column:
    """Build one mask per band from ``fixed_bits`` and a round-robin subset of ``varying_bits``."""
    bits = F.filter(F.lit(_BIT_MASKS), lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % num_bands == band)
        return F.aggregate(band_bits, fixed_bits, lambda mask, bit: mask.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_band_mask)
