"""Graph algorithms implemented as iterative joins and aggregations.

Vertices are assigned numeric IDs first, so that the iterations shuffle and hash plain longs.
Every step pre-aggregates messages before its shuffle and joins through :func:`skew_join`, because
most repositories depend on the same few. State is materialized to shared storage between passes,
and every algorithm runs to its own termination condition with no additional iteration limit.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.evaluation import with_columns_no_pushdown
from vulnlake.operators.joins import skew_join
from vulnlake.operators.ordering import with_sequence_number
from vulnlake.session import materialize, release_materialized, run_concurrently

# Steps planned as one job. A higher value starts fewer jobs but may run steps past convergence.
_STEPS_PER_PASS = 5
# The first sketch pass is shorter, since all incoming hashes count as new until it is materialized.
_INITIAL_SKETCH_STEPS = 3
_PASSES_BEFORE_SHORTCUTS = 4
_SHORTCUT_LEVELS = 24
_NUM_RANDOM_MARKERS = 3


@dataclass(frozen=True)
class Graph:
    """A directed graph without self-loops or duplicate edges.

    Attributes:
        vertices: ``id``, ``name`` and any attributes. IDs ascend in the chosen sort order.
        links: The edges, as ``src`` and ``dst`` vertex IDs.
    """

    vertices: DataFrame
    links: DataFrame


def build_graph(
    vertices: DataFrame, links: DataFrame, order: Sequence[Column | str] = ("name",)
) -> Graph:
    """Build a graph from named vertices, assigning numeric IDs that ascend by ``order``.

    Args:
        vertices: A unique ``name`` and any attributes. Missing edge endpoints are added with
            null attributes.
        links: Distinct edges, as ``src`` and ``dst`` names.
        order: The sort order for ID assignment. Must end in ``name``.
    """
    links = links.filter(F.col("src") != F.col("dst")).select("src", "dst")
    vertices, links = run_concurrently(
        links.sparkSession, partial(materialize, vertices), partial(materialize, links)
    )
    endpoints = links.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    vertices = with_sequence_number(vertices.join(endpoints, "name", "full"), order)
    for endpoint in ("src", "dst"):
        ids = vertices.select(F.col("name").alias(endpoint), "id")
        links = (
            skew_join(links, ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    return Graph(vertices, materialize(links))


def reverse_edges(links: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of every edge."""
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def propagate(
    values: DataFrame,
    links: DataFrame,
    combine: Callable[[Column], Column],
    *,
    count_hops: bool = False,
) -> DataFrame:
    """Propagate values from ``src`` to ``dst`` until convergence.

    Only vertices that changed in the last step of a pass send messages in the next one.

    Args:
        values: The ``id`` of every vertex and its value columns. Nulls are not propagated.
        links: Edges with ``src`` and ``dst``. Like ``values``, they are read repeatedly.
        combine: An aggregate that ignores nulls, duplicates and order, such as ``min``.
        count_hops: Add 1 to a value for each edge that it traverses.
    """
    value_cols = [name for name in values.columns if name != "id"]
    payloads = {
        name: F.col(name) + F.col("hops") if count_hops else F.col(name)
        for name in value_cols
    }
    new_values = [combine(payloads[name]).alias(name) for name in value_cols]
    old_values = [
        combine(F.when(F.col("hops") == 0, F.col(name))).alias(name)
        for name in value_cols
    ]
    is_changed = (F.struct(*new_values) != F.struct(*old_values)).alias("is_news")
    receiver = F.col("dst").alias("id")

    state, frontier = values, values.dropna(how="all", subset=value_cols)

    def get_candidate_edges() -> DataFrame:
        return _select_best_edges(links, state, combine) if count_hops else links

    for routes in _iter_routes_by_pass(values.select("id"), links, get_candidate_edges):
        for _ in range(_STEPS_PER_PASS - 1):
            frontier = (
                skew_join(routes, frontier, "id").groupBy(receiver).agg(*new_values)
            )
        messages = skew_join(routes, frontier, "id").select("dst", "hops", *value_cols)
        all_messages = messages.union(state.select("id", F.lit(0), *value_cols))
        previous, state = state, materialize(
            all_messages.groupBy(receiver).agg(*new_values, is_changed)
        )
        if previous is not values:
            release_materialized(previous)
        frontier = state.filter("is_news").drop("is_news")
        if frontier.isEmpty():
            break
    return state.drop("is_news")


def _iter_routes_by_pass(
    vertices: DataFrame, links: DataFrame, get_candidate_edges: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield each pass's routes (``id``, ``dst``, ``hops``): all edges plus zero-hop self-loops.

    If the first few passes do not converge, the graph has long chains. Pointer jumping then adds
    shortcuts to each vertex from one ancestor 2, 4, 8... hops back, so that a chain takes a
    logarithmic number of passes. Once the shortcuts cannot be extended, they are rebuilt from the
    current candidate edges. They only reduce the number of passes and never affect the result.
    """
    steps = links.select(F.col("src").alias("id"), "dst", F.lit(1).alias("hops"))
    base_routes = steps.union(vertices.select("id", "id", F.lit(0)))
    yield from itertools.repeat(base_routes, _PASSES_BEFORE_SHORTCUTS)
    while True:
        routes = base_routes
        jumps = materialize(_select_chain_predecessors(get_candidate_edges()))
        for level in range(1, _SHORTCUT_LEVELS + 1):
            from_via = jumps.withColumnRenamed("id", "via")
            to_via = jumps.withColumnRenamed("dst", "via")
            jumps = materialize(skew_join(from_via, to_via, "via").select("id", "dst"))
            if jumps.isEmpty():
                break
            routes = routes.union(jumps.withColumn("hops", F.lit(2**level)))
            if level % 2 == 0:
                yield routes
        yield from itertools.repeat(routes, _PASSES_BEFORE_SHORTCUTS)


def _select_best_edges(
    links: DataFrame, state: DataFrame, combine: Callable[[Column], Column]
) -> DataFrame:
    """Select the edges into each ``dst`` whose source ranks best on the first value column."""
    candidates = skew_join(
        links, state.select(state.columns[:2]).toDF("src", "offer"), "src"
    )
    best_values = candidates.groupBy("dst").agg(combine(F.col("offer")).alias("offer"))
    return materialize(
        skew_join(candidates, best_values, ["dst", "offer"], "left_semi")
    )


def _select_chain_predecessors(links: DataFrame) -> DataFrame:
    """Select the predecessor ``id`` of each ``dst`` that is most likely to lie on a long chain.

    Among predecessors with an incoming edge, this picks the one with the lowest out-degree.
    """
    out_degrees = links.groupBy("src").count()
    candidates = out_degrees.join(reverse_edges(links).select("src").distinct(), "src")
    return (
        skew_join(links, candidates, "src")
        .groupBy("dst")
        .agg(F.min_by("src", F.struct("count", "src")).alias("id"))
    )


def weakly_connected_components(graph: Graph) -> DataFrame:
    """Label each vertex with ``component``, the minimum ID in its weakly connected component.

    Alternates the large-star and small-star contractions of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), whose number of passes does not depend on the diameter.
    Pairs always have ``high`` > ``low``; at convergence each is a vertex and its component.
    """

    def with_min_neighbour(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
        min_ids = neighbours.groupBy("center").agg(F.min("other").alias("least"))
        return skew_join(pairs, min_ids, "center").withColumn(
            "least", F.least("least", "center")
        )

    pairs = graph.links.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    while True:
        low_to_high = pairs.select(
            F.col("low").alias("center"), F.col("high").alias("other")
        )
        high_to_low = (
            with_min_neighbour(low_to_high, low_to_high.union(pairs))
            .select(F.col("other").alias("center"), F.col("least").alias("other"))
            .distinct()
        )
        previous, pairs = pairs, materialize(
            with_min_neighbour(high_to_low, high_to_low)
            .select(F.explode(F.array("center", "other")), "least")
            .toDF("high", "low")
            .filter(F.col("high") != F.col("low"))
            .distinct()
        )
        release_materialized(previous)
        leaves_and_centers = pairs.select("high").union(pairs.select("low").distinct())
        if (
            leaves_and_centers.groupBy("high")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            return _with_component(graph, pairs.toDF("id", "component"))


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Label each vertex with ``component``, the minimum ID in its strongly connected component.

    Propagates the minimum ID forward and backward; where the two agree, that is the vertex's
    component. The minimums of a few random markers are also propagated in both directions. All
    members of a component get the same labels, so edges between vertices whose labels differ lie
    on no cycle and are dropped. This splits up the graph, and the process repeats on the small
    remaining subgraph.
    """
    links = graph.links
    resolved = [
        graph.vertices.select("id", F.col("id").alias("component")).filter(F.lit(False))
    ]
    for iteration in itertools.count():
        internal_ids = materialize(
            links.select("src").intersect(links.select("dst")).toDF("id")
        )
        if internal_ids.isEmpty():
            break
        links = materialize(
            _filter_intra_group_edges(links, internal_ids.withColumn("group", F.lit(0)))
        )
        markers = [f"mark_{index}" for index in range(_NUM_RANDOM_MARKERS)]
        labels = internal_ids.select(
            "id",
            F.col("id").alias("least"),
            *(
                F.xxhash64(F.lit(f"{marker}/{iteration}"), "id").alias(marker)
                for marker in markers
            ),
        )
        upstream, downstream = run_concurrently(
            links.sparkSession,
            partial(propagate, labels, links, F.min),
            partial(propagate, labels, reverse_edges(links), F.min),
        )
        joined = upstream.alias("up").join(downstream.alias("down"), "id")
        is_resolved = F.col("up.least") == F.col("down.least")
        resolved.append(joined.filter(is_resolved).select("id", "up.least"))
        label_cols = [
            f"{side}.{name}" for side in ("up", "down") for name in ("least", *markers)
        ]
        unresolved = joined.filter(~is_resolved).select(
            "id", F.xxhash64(*label_cols).alias("group")
        )
        links = materialize(_filter_intra_group_edges(links, unresolved))
    return _with_component(graph, reduce(DataFrame.union, resolved))


def map_edges_to_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its ``component``, keeping duplicates and self-loops."""
    for endpoint in ("src", "dst"):
        lookup = components.select(F.col("id").alias(endpoint), "component")
        links = (
            skew_join(links, lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return links


def longest_path_lengths(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the ``length`` of the longest path from each ``id`` in an acyclic graph."""
    lengths = vertices.select("id", F.lit(0).alias("length"))
    return propagate(lengths, reverse_edges(links), F.max, count_hops=True)


def shortest_paths(graph: Graph, is_target: Column) -> DataFrame:
    """Return a shortest ``path`` of vertex names for each vertex that can reach a target.

    Ties are broken by the minimum ID at each hop. Distances are computed first; paths are then
    built from single hops by pointer jumping, doubling in length with each pass.
    """
    distances = propagate(
        graph.vertices.select("id", F.when(is_target, 0).alias("distance")),
        reverse_edges(graph.links),
        F.min,
        count_hops=True,
    ).dropna()
    next_hops = (
        skew_join(graph.links, distances.withColumnRenamed("id", "dst"), "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.min_by("dst", F.struct("distance", "dst")).alias("next"))
    )
    paths = materialize(
        graph.vertices.join(distances, "id")
        .join(next_hops, "id", "left")
        .select(
            "id",
            F.array("name").alias("path"),
            F.when(F.col("distance") > 0, F.col("next")).alias("next"),
        )
    )
    while not paths.filter(F.col("next").isNotNull()).isEmpty():
        previous = paths
        paths = materialize(
            skew_join(
                paths, paths.toDF("next", "rest", "beyond"), "next", "left"
            ).select(
                "id",
                F.concat("path", F.coalesce("rest", F.array())).alias("path"),
                F.col("beyond").alias("next"),
            )
        )
        release_materialized(previous)
    return paths.drop("next")


def pagerank(graph: Graph, damping: float, iterations: int) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` by power iteration from a uniform start.

    Dangling vertices distribute their score across all vertices. Doing that directly would need
    a global sum, and therefore a job, in every iteration. However, an iteration is linear: it
    moves scores along edges and adds a constant to every vertex. So unit scores are propagated
    for 0, 1, 2... steps, and these walks are then summed with weights that keep the total at 1.
    Walks end at dangling vertices, so later steps process fewer rows.
    """
    edge_weights = graph.links.groupBy("src").agg(
        (damping / F.count("*")).alias("fraction")
    )
    routes = materialize(
        skew_join(graph.links, edge_weights, "src").withColumnRenamed("src", "id")
    )
    walk = graph.vertices.select("id", F.lit(1.0).alias("mass"))
    walks = [walk.withColumn("steps", F.lit(0))]
    for pass_steps in itertools.batched(range(1, iterations + 1), _STEPS_PER_PASS):
        pass_walks = []
        for steps in pass_steps:
            # The next join would push this filter down into its own copy of the subplan. Applying
            # it here keeps both copies identical, so that Spark reuses the shuffle.
            walk = (
                skew_join(routes, walk, "id")
                .filter(F.col("dst").isNotNull())
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("mass") * F.col("fraction")).alias("mass"))
            )
            pass_walks.append(walk.withColumn("steps", F.lit(steps)))
        walks.append(materialize(reduce(DataFrame.union, pass_walks)))
        walk = walks[-1].filter(F.col("steps") == pass_steps[-1]).drop("steps")

    all_walks = reduce(DataFrame.union, walks)
    mass = dict(all_walks.groupBy("steps").sum("mass").take(iterations + 1))
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * mass.get(step, 0.0) for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated) / mass.get(0, 1.0))
    weighted_mass = F.col("mass") * F.get(F.lit(weights), F.col("steps"))
    return all_walks.groupBy("id").agg(F.sum(weighted_mass).alias("score"))


def estimate_ancestors(graph: Graph, precision: int) -> DataFrame:
    """Estimate the number of other vertices (``ancestors``) that can reach each ``id``.

    Each vertex keeps a theta sketch of its ancestors, with at most ``2 ** precision`` hashes, and
    propagates only newly added hashes. Smaller sets are exact; for larger ones the standard
    error is ``2 ** (-precision / 2)``.
    """
    initial = graph.vertices.groupBy("id").agg(
        F.theta_sketch_agg("name", precision).alias("sketch")
    )
    state = materialize(initial.withColumn("news", F.col("sketch")))
    steps = _INITIAL_SKETCH_STEPS
    for routes in _iter_routes_by_pass(
        graph.vertices, graph.links, lambda: graph.links
    ):
        outgoing = routes.filter(F.col("hops") > 0).select("id", "dst")
        previous = state
        state = materialize(_propagate_sketches(state, outgoing, steps, precision))
        release_materialized(previous)
        if state.filter(F.col("news").isNotNull()).isEmpty():
            break
        steps = _STEPS_PER_PASS
    return state.select(
        "id", (F.theta_sketch_estimate("sketch") - 1).alias("ancestors")
    )


def _propagate_sketches(
    state: DataFrame, routes: DataFrame, steps: int, precision: int
) -> DataFrame:
    """Return each ``id`` with its ``sketch`` and unsent delta (``news``) after ``steps`` steps.

    The sketches are shuffled once for all steps. A vertex does not forward hashes it had at the
    start of the pass, or hashes that overflow its sketch, as those would overflow downstream too.
    """
    union_agg = partial(F.theta_union_agg, lgNomEntries=precision)
    union = partial(F.theta_union, lgNomEntries=precision)
    # The joins would add these filters to only some copies of the subplan, preventing shuffle reuse.
    routes = routes.filter(F.col("dst").isNotNull())
    state = state.filter(F.col("id").isNotNull() & F.col("sketch").isNotNull())
    # Sketches are often identical, so their file size would mislead Spark into a broadcast join.
    sketches = state.select("id", F.col("sketch").alias("known")).hint("merge")
    frontier = state.filter(F.col("news").isNotNull()).select("id", "news")

    def aggregate_messages(frontier: DataFrame) -> DataFrame:
        messages = skew_join(routes, frontier.hint("merge"), "id")
        return messages.groupBy(F.col("dst").alias("id")).agg(
            union_agg("news").alias("arrived")
        )

    def compute_delta(baseline_col: str) -> Column:
        is_changed = F.col("sketch") != F.col(baseline_col)
        return F.when(is_changed, F.theta_difference("sketch", baseline_col)).alias(
            "news"
        )

    deltas = []
    for _ in range(steps - 1):
        updated = with_columns_no_pushdown(
            aggregate_messages(frontier).join(sketches, "id"),
            sketch=union("known", "arrived"),
        )
        frontier = updated.filter("sketch != known").select(
            "id", compute_delta("known")
        )
        deltas.append(frontier)
    sent_deltas = (
        reduce(DataFrame.union, deltas)
        .groupBy("id")
        .agg(union_agg("news").alias("sent"))
    )
    merged = sketches.join(sent_deltas, "id", "left").join(
        aggregate_messages(frontier), "id", "left"
    )
    merged = with_columns_no_pushdown(
        merged, told=F.coalesce(union("known", "sent"), "known")
    )
    merged = with_columns_no_pushdown(
        merged, sketch=F.coalesce(union("told", "arrived"), "told")
    )
    return merged.select("id", "sketch", compute_delta("told"))


def build_ancestor_bitmaps(graph: Graph, max_links: int) -> DataFrame:
    """Build bitmaps of the vertices that reach each ``id`` within 0, 1... ``max_links`` hops.

    The sets are never enumerated. A row covers the 64 IDs of one ``word``, with one bit per ID in
    the columns ``within_0``, ``within_1`` and so on. Merge bitmaps with :func:`union_bitmaps`.
    """
    vertex_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int")
    )
    initial = graph.vertices.select(
        "id", F.shiftright("id", 6).alias("word"), vertex_bit.alias("own")
    )
    bitmaps = initial.withColumnRenamed("own", "within_0")
    for max_hops in range(1, max_links + 1):
        bitmap_cols = [f"within_{hops}" for hops in range(max_hops + 1)]
        messages = skew_join(graph.links, bitmaps.withColumnRenamed("id", "src"), "src")
        bitmaps = union_bitmaps(
            initial.select(
                "id", "word", *(F.col("own").alias(name) for name in bitmap_cols)
            ).union(messages.select("dst", "word", F.lit(0), *bitmap_cols[:-1])),
            "id",
        )
    return bitmaps


def union_bitmaps(bitmaps: DataFrame, key: str) -> DataFrame:
    """Union the bitmaps from :func:`build_ancestor_bitmaps` for each ``key``."""
    bitmap_cols = [name for name in bitmaps.columns if name.startswith("within_")]
    return bitmaps.groupBy(key, "word").agg(
        *(F.bit_or(name).alias(name) for name in bitmap_cols)
    )


def with_degrees(graph: Graph) -> DataFrame:
    """Return the vertices with their in-degree (``incoming``) and out-degree (``outgoing``)."""
    vertices = graph.vertices
    for endpoint, name in (("dst", "incoming"), ("src", "outgoing")):
        degrees = graph.links.groupBy(F.col(endpoint).alias("id")).agg(
            F.count("*").alias(name)
        )
        vertices = vertices.join(degrees, "id", "left")
    return vertices.fillna(0, ["incoming", "outgoing"])


def _filter_intra_group_edges(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints are in the same ``group``."""
    with_src_group = skew_join(links, groups.withColumnRenamed("id", "src"), "src")
    dst_groups = groups.withColumnRenamed("id", "dst")
    return skew_join(with_src_group, dst_groups, ["dst", "group"], "left_semi").select(
        "src", "dst"
    )


def _with_component(graph: Graph, components: DataFrame) -> DataFrame:
    return graph.vertices.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
