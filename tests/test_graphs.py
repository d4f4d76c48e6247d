"""Tests for graph algorithms against in-memory references, on cyclic graphs and long chains."""

from __future__ import annotations

import itertools
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import to_multiset, run_reference_sql
from tests.support.sessions import create_df
from vulnlake.operators import graphs
from vulnlake.operators.traversal import bounded_bfs
from vulnlake.plans.graph.spread import advisory_blast_radius
from vulnlake.plans.graph.structure import repository_pagerank


def make_cyclic_edges() -> set[tuple[str, str]]:
    """Return sparse random edges, a chain of 2-cycles, an isolated cycle and a self-loop."""
    rng = Random(3)
    edges = {(f"v{rng.randrange(70)}", f"v{rng.randrange(70)}") for _ in range(85)}
    for cycle in range(6):
        edges |= {
            (f"r{cycle}a", f"r{cycle}b"),
            (f"r{cycle}b", f"r{cycle}a"),
            (f"r{cycle}b", f"r{cycle + 1}a"),
        }
    return edges | {(f"o{n}", f"o{(n + 1) % 9}") for n in range(9)} | {("self", "self")}


def make_chain_vertices(length: int) -> list[str]:
    return Random(4).sample([f"c{number}" for number in range(length)], length)


def bfs_distances(edges, start):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier = {}, {start}
    for distance in itertools.count():
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, distance)
        frontier = {
            target for source in frontier for target in adjacency[source]
        } - distances.keys()


def get_vertices(edges):
    return sorted({name for edge in edges for name in edge})


def make_graph(spark, edges):
    vertices_df = create_df(
        spark, "name string", [(name,) for name in get_vertices(edges)]
    )
    return graphs.build_graph(
        vertices_df, create_df(spark, "src string, dst string", list(edges))
    )


def get_component_names(components_df):
    vertex_rows = components_df.collect()
    name_by_id = {row.id: row.name for row in vertex_rows}
    return {row.name: name_by_id[row.component] for row in vertex_rows}


def track_writes(monkeypatch):
    writes = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: writes.append(df) or original_materialize(df)
    )
    return writes


@pytest.fixture(scope="module")
def tangled(spark):
    return make_graph(spark, make_cyclic_edges())


@pytest.fixture(scope="module")
def chained(spark):
    return make_graph(spark, list(itertools.pairwise(make_chain_vertices(300))))


def test_bounded_bfs(spark):
    edges = make_cyclic_edges()
    seeds = [
        (name, name, 1 + index % 4) for index, name in enumerate(get_vertices(edges))
    ]
    seeds.append(("far", "r0a", 50))
    expected = {
        (seed, name, distance + 1): 1
        for seed, start, max_depth in seeds
        for name, distance in bfs_distances(edges, start).items()
        if distance < max_depth
    }
    result = bounded_bfs(
        create_df(spark, "src string, dst string", list(edges)),
        create_df(spark, "seed string, vertex string, max_depth int", seeds),
    )
    assert to_multiset(result) == expected


def test_weakly_connected_components(tangled):
    undirected_edges = make_cyclic_edges() | {
        edge[::-1] for edge in make_cyclic_edges()
    }
    expected = {
        name: min(bfs_distances(undirected_edges, name))
        for name in get_vertices(undirected_edges)
    }
    assert get_component_names(graphs.weakly_connected_components(tangled)) == expected


def test_long_chain_is_single_component(chained):
    assert get_component_names(
        graphs.weakly_connected_components(chained)
    ) == dict.fromkeys(make_chain_vertices(300), "c0")


def test_strongly_connected_components(tangled):
    reachable = {
        name: bfs_distances(make_cyclic_edges(), name)
        for name in get_vertices(make_cyclic_edges())
    }
    expected = {
        name: min(other for other in reachable[name] if name in reachable[other])
        for name in reachable
    }
    assert (
        get_component_names(graphs.strongly_connected_components(tangled)) == expected
    )


def test_longest_paths_converge_quickly_on_long_chain(chained, monkeypatch):
    writes = track_writes(monkeypatch)
    lengths_df = graphs.longest_path_lengths(chained.vertices, chained.links).join(
        chained.vertices, "id"
    )
    assert {row.length: row.name for row in lengths_df.collect()} == dict(
        enumerate(reversed(make_chain_vertices(300)))
    )
    assert len(writes) < 25


def test_longest_paths_converge_quickly_with_shortcut_edges(spark, monkeypatch):
    names = make_chain_vertices(1000)
    edges = [
        (name, successor)
        for n, name in enumerate(names)
        for successor in names[n + 1 : n + 3]
    ]
    graph = make_graph(spark, edges + [(name, "hub") for name in names])
    writes = track_writes(monkeypatch)
    lengths_df = graphs.longest_path_lengths(graph.vertices, graph.links).join(
        graph.vertices, "id"
    )
    assert [row.name for row in lengths_df.orderBy(F.desc("length")).collect()] == [
        *names,
        "hub",
    ]
    assert lengths_df.select(F.max("length")).first()[0] == 1000
    assert len(writes) < 80


def test_shortest_paths_break_ties_lexicographically(tangled):
    edges = make_cyclic_edges()
    targets = {"v1", "v20", "v33", "r6a", "o0"}
    paths = {target: (target,) for target in targets}
    while candidate_paths := sorted(
        (src, *paths[dst]) for src, dst in edges if dst in paths and src not in paths
    ):
        paths |= {path[0]: path for path in reversed(candidate_paths)}
    result = graphs.shortest_paths(tangled, F.col("name").isin(*targets))
    assert to_multiset(result.select("path")) == {(path,): 1 for path in paths.values()}


def test_small_ancestor_counts_are_exact(tangled):
    reversed_edges = {edge[::-1] for edge in make_cyclic_edges()}
    expected = {
        name: len(bfs_distances(reversed_edges, name)) - 1
        for name in get_vertices(reversed_edges)
    }
    result = graphs.estimate_ancestors(tangled, precision=10).join(
        tangled.vertices, "id"
    )
    assert {row.name: row.ancestors for row in result.collect()} == expected


def test_saturated_sketches_match_sketches_of_exact_ancestors(spark, tangled):
    reversed_edges = {edge[::-1] for edge in make_cyclic_edges()}
    ancestor_pairs = [
        (name, ancestor)
        for name in get_vertices(reversed_edges)
        for ancestor in bfs_distances(reversed_edges, name)
    ]
    expected = (
        create_df(spark, "name string, other string", ancestor_pairs)
        .groupBy("name", "other")
        .agg(F.theta_sketch_agg("other", 4).alias("sketch"))
        .groupBy("name")
        .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", 4)) - 1)
    )
    result = graphs.estimate_ancestors(tangled, precision=4).join(
        tangled.vertices, "id"
    )
    assert any(
        len(bfs_distances(reversed_edges, name)) > 2**4
        for name in get_vertices(reversed_edges)
    )
    assert to_multiset(result.select("name", "ancestors")) == to_multiset(expected)


def test_vertex_propagates_only_unseen_hashes(spark):
    vertex_items = [(1, n) for n in range(50)] + [(2, n) for n in range(48)] + [(3, 99)]
    state_df = (
        create_df(spark, "id bigint, item bigint", vertex_items)
        .groupBy("id")
        .agg(F.theta_sketch_agg("item", 10).alias("sketch"))
        .withColumn("news", F.when(F.col("id") == 1, F.col("sketch")))
    )
    edges_df = create_df(spark, "id bigint, dst bigint", [(1, 2), (2, 3)])
    result = graphs._propagate_sketches(state_df, edges_df, steps=2, precision=10)
    assert dict(
        result.select("id", F.theta_sketch_estimate("news")).dropna().collect()
    ) == {3: 2}


def test_pagerank_matches_reference_power_iteration(spark, awkward_dir):
    edges = [
        (a, b)
        for a, b, _ in to_multiset(run_reference_sql(awkward_dir, "repository_links"))
        if a != b
    ]
    names = {
        row[0] for row in to_multiset(run_reference_sql(awkward_dir, "snapshot_units"))
    }
    adjacency = {name: [b for a, b in edges if a == name] for name in names}
    scores = dict.fromkeys(names, 1 / len(names))
    for _ in range(20):
        contributions = dict.fromkeys(names, 0.0)
        for name, score in scores.items():
            for target in adjacency[name] or names:
                contributions[target] += score / len(adjacency[name] or names)
        scores = {
            name: 0.15 / len(names) + 0.85 * total
            for name, total in contributions.items()
        }

    result = repository_pagerank(spark, awkward_dir).collect()
    assert {row.repository: row.score for row in result} == pytest.approx(
        scores, rel=1e-11
    )
    assert {row.repository: (row.dependents, row.dependencies) for row in result} == {
        name: (sum(b == name for _, b in edges), len(adjacency[name])) for name in names
    }


def test_blast_radius_with_hubs_and_cycles(spark, tmp_path):
    edges = (
        make_cyclic_edges()
        | {(f"fan{n}", f"v{n % 3}") for n in range(300)}
        | {("v0", "o0"), ("o3", "v0")}
    )
    names, rng = get_vertices(edges), Random(5)
    packages_by_advisory = {
        f"GHSA-{n}": rng.sample(names[300:], 1 + n % 3) for n in range(40)
    }
    data_dir = rows.write_tables(
        tmp_path,
        components=[
            rows.component(ecosystem, name, rows.at(), name) | {"id": prefix + name}
            for name in names
            for ecosystem, prefix in (("github", ""), ("npm", "package of "))
        ],
        dependency_relations=[
            rows.edge(src, f"package of {dst}", rows.at()) for src, dst in edges
        ],
        advisories=[
            {"_row_id": ghsa_id, "ghsa_id": ghsa_id, "updated_at": rows.at()}
            for ghsa_id in packages_by_advisory
        ],
        advisories_vulnerabilities=[
            {"_parent_id": ghsa_id, "package__ecosystem": "npm", "package__name": name}
            for ghsa_id, packages in packages_by_advisory.items()
            for name in packages
        ],
    )
    reversed_edges = {(dst, src) for src, dst in edges}
    expected = {}
    for ghsa_id, packages in packages_by_advisory.items():
        direct_edges = {(ghsa_id, src) for src, dst in edges if dst in packages}
        distances = list(bfs_distances(reversed_edges | direct_edges, ghsa_id).values())
        if counts_by_distance := direct_edges and [
            distances.count(distance) for distance in range(1, 5)
        ]:
            expected[ghsa_id, "low", *counts_by_distance, sum(counts_by_distance)] = 1
    assert to_multiset(advisory_blast_radius(spark, data_dir, max_links=3)) == expected
