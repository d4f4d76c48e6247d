"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, generate_text, stored
from tests.support.comparison import to_multiset
from tests.support.sessions import create_df
from vulnlake.llm.hamming_trie import PatriciaTries, find_spanning_edges
from vulnlake.llm.queries import simhash_components
from vulnlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    cluster_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    is_close = np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    return sorted(map(tuple, np.argwhere(is_close).tolist()))


def components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))


def make_clustered_fingerprints(seed):
    """Generate random fingerprints, a long chain of neighbors and a dense near-duplicate cluster."""
    rng = random.Random(seed)

    def flip_bits(value, count, positions):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(150):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 5]), range(64))
        )
    dense_cluster = (
        flip_bits(fingerprints[9], rng.randint(1, 9), range(0, 64, 2))
        for _ in range(900)
    )
    return sorted({*fingerprints, *dense_cluster})


def test_fingerprint_matches_reference_on_edge_cases_and_long_text():
    for text in (*EDGE_CASE_TEXTS, "a b c d e", generate_text(1, 70_000)):
        assert fingerprint((text or "").encode(), 4) % 2**64 == reference_fingerprint(
            text
        )


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_search_finds_each_close_pair_within_group_once(budget):
    fingerprints = make_clustered_fingerprints(budget)
    tries = PatriciaTries(
        np.array(fingerprints, np.uint64), np.arange(len(fingerprints)) % 700 == 0
    )
    actual = np.sort(np.hstack(list(tries.close_pairs(budget))), axis=0).T.tolist()
    expected = [
        (a, b) for a, b in close_pairs(fingerprints, budget) if a // 700 == b // 700
    ]
    assert sorted(map(tuple, actual)) == expected


def test_dense_group_yields_fewer_edges_than_fingerprints():
    assert find_spanning_edges(np.zeros(1024), np.arange(1024), 4).shape == (2, 1023)


@pytest.mark.parametrize("trie_size", [2048, 60])
def test_splitting_oversized_groups_preserves_connected_components(spark, trie_size):
    fingerprints = make_clustered_fingerprints(1)
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in signed_values]
    )
    edges = build_fingerprint_edges(fingerprints_df, 4, trie_size).collect()
    index_pairs = [
        (signed_values.index(src), signed_values.index(dst)) for src, dst in set(edges)
    ]
    assert components(len(fingerprints), index_pairs) == components(
        len(fingerprints), close_pairs(fingerprints, 4)
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    docs = stored(sample_dir)
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    roots = components(len(docs), close_pairs(fingerprints, 4))
    assert [
        tuple(row.values())
        for row in sort_by_doc_id(simhash_components(spark, sample_dir))
    ] == [
        (doc["doc_id"], f"{value:016x}", docs[root]["doc_id"])
        for doc, value, root in zip(docs, fingerprints, roots)
    ]


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (9, first.upper()),
        (5, second),
        (None, third),
    ]
    docs_df = create_df(spark, "doc_id long, text string", [*rows, (7, None), (8, " ")])
    docs_df = docs_df.withColumns(
        {name: F.lit(1) for name in ("fingerprint", "_document", "document")}
    )
    clusters_df = cluster_near_duplicates(docs_df).select("doc_id", "component_id")
    expected = {
        (5, 5): 3,
        (None, 5): 1,
        (9, 5): 1,
        (None, None): 1,
        (7, 7): 1,
        (8, 7): 1,
    }
    assert to_multiset(clusters_df) == expected
    deduplicated_rows = [(5, first), (5, second), (None, third), (7, None)]
    assert to_multiset(drop_near_duplicates(docs_df)) == {
        (*row, 1, 1, 1): 1 for row in deduplicated_rows
    }


def test_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(
            create_df(spark, "doc_id long, text string", [])
        ).count()
        == 0
    )
