"""Graph algorithms over an edge DataFrame, implemented as iterative joins and aggregations.

All three use path compression, so a chain of n nodes takes about log n iterations instead of n. Graphs that cannot be
compressed (both deep and wide) fall back to frontier traversal: the edges are not rewritten, and each iteration writes
only the nodes it reaches. A node's neighbors are always aggregated, never collected, and joins on high-degree nodes
use :func:`skew_aware_join`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
)

from veilframe.plans.iteration import AppendOnlyTable, Metrics, iterate, unchanged
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.workspace import materialize

_MAX_PATH_LENGTH = 2**31 - 1
_WARMUP_ITERATIONS = 3
_MIN_GROWTH_FACTOR = 1.25


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of ``edges(source, target)``.

    The root is the lowest node in a connected component. This is the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration redirects edges to lower
    nodes until every component is a star.
    """

    def get_min_neighbors(edges_df: DataFrame, join_key: str) -> DataFrame:
        return edges_df.groupBy(col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        )

    def step(state: DataFrame, _: int) -> DataFrame:
        large_star = skew_aware_join(
            state, get_min_neighbors(state, "low"), ["low"], spread_by="high"
        )
        large_star = large_star.selectExpr("high", "coalesce(lowest, low) AS low")
        small_star = skew_aware_join(
            large_star, get_min_neighbors(large_star, "high"), ["high"], spread_by="low"
        )
        return small_star.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        ).distinct()

    initial_state = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    # An iteration can only merge edges or lower their endpoints, so unchanged metrics imply an unchanged graph.
    metric_exprs = {
        "edges": count("*"),
        "ends": expr("sum(CAST(high AS DECIMAL(28, 0)) + low)"),
    }
    return iterate(initial_state.distinct(), step, metric_exprs).toDF("node", "root")


def compute_max_depths(edges: DataFrame) -> DataFrame:
    """Return ``node, depth`` for each source node of ``edges(source, target)``.

    The depth is the length of the node's longest path, or null if the node reaches a cycle.

    In each state row, ``hops`` is a lower bound on the longest path from ``node`` to ``via``, or to a sink if ``via``
    is null. Each iteration bypasses every ``via`` with at most one unresolved dependency, halving all chains at once.
    It also drops an edge if an alternative path to the same node is at least as long, which reduces chains with
    redundant edges to simple ones.
    """

    def step(state: DataFrame, iteration: int) -> DataFrame:
        def build_shortcut_sql(prefix: str) -> str:
            # Detours apply in one random direction only, so two edges on a cycle never eliminate each other.
            hash_order_sql = (
                f"xxhash64(via, {iteration}) < xxhash64({prefix}_end, {iteration})"
            )
            role_sql = f"CASE WHEN links = 1 THEN 'bound' WHEN links > 1 AND {hash_order_sql} THEN 'detour' END"
            return f"struct({role_sql} AS role, {prefix}_end AS via, least(hops + {prefix}_hops, {_MAX_PATH_LENGTH}) AS hops)"

        neighbors = _summarize_neighbors(
            state, expr("max(if(via IS NULL, hops, 0)) AS floor")
        )
        candidates = skew_aware_join(
            state, neighbors, ["via"], spread_by="node"
        ).selectExpr(
            "node",
            "via IS NOT NULL AND nvl(links, 0) = 0 AS advanced",
            f"""inline(array(
                if(links > 1, struct('bound' AS role, via, hops),
                    struct('bound' AS role, NULL AS via, hops + nvl(floor, 0) AS hops)),
                {build_shortcut_sql("one")},
                {build_shortcut_sql("other")}
            ))""",
        )
        longest_paths = candidates.groupBy("node", "via").agg(
            expr("max(if(role = 'bound', hops, NULL)) AS hops"),
            expr("max(if(role = 'detour', hops, NULL)) AS detour"),
            bool_or("advanced").alias("advanced"),
        )
        return longest_paths.filter("hops > nvl(detour, 0)").drop("detour")

    def has_converged(_: object, current: Metrics) -> bool:
        # If no dependency was resolved, every unresolved node depends on another one, so they all reach a cycle.
        return not (current["waiting"] and current["advanced"])

    initial_state = edges.selectExpr(
        "source AS node", "target AS via", "1L AS hops", "true AS advanced"
    ).distinct()
    state, converged = _compress_paths(
        initial_state,
        step,
        {"waiting": count("via"), "advanced": count_if("advanced")},
        has_converged,
    )
    nodes = state.groupBy("node").agg(
        count("via").alias("links"), expr("max(if(via IS NULL, hops, 0)) AS floor")
    )
    if converged:
        return nodes.selectExpr(
            "node", "CAST(if(links = 0, floor, NULL) AS INT) AS depth"
        )
    depths = _compute_topological_depths(state.filter("via IS NOT NULL"), nodes)
    return nodes.join(depths, "node", "left").selectExpr(
        "node", "CAST(depth AS INT) AS depth"
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node, hops, origin`` for nodes reachable from ``origins(node)`` over undirected ``edges(source, target)``.

    This is a multi-source shortest path search, with ties broken by the lowest origin. Each state row is an edge of
    length ``hops`` from ``node`` to ``via`` or, if ``via`` is null, the node's best known distance. Each iteration
    relaxes every edge. It also bypasses nodes with at most two edges, never two adjacent nodes at once, and drops the
    edges to nodes whose distance is final.
    """

    def step(state: DataFrame, iteration: int) -> DataFrame:
        distance_exprs = min_by("hops", "origin").alias("offer"), F.min("origin").alias(
            "offered_origin"
        )
        hash_order_sql = f"xxhash64(via, {iteration}) < least(xxhash64(one_end, {iteration}), xxhash64(other_end, {iteration}))"
        status_sql = f"""CASE
            WHEN links = 0 OR offer < {iteration} THEN 'final'
            WHEN links = 1 OR (links = 2 AND {hash_order_sql}) THEN 'bypassed'
        END"""
        neighbors = _summarize_neighbors(state, *distance_exprs).withColumn(
            "fate", expr(status_sql)
        )
        candidates = skew_aware_join(
            state, neighbors, ["via"], spread_by="node"
        ).selectExpr(
            "node",
            """inline(array(
                struct(fate IS NULL AS kept, via, hops, origin),
                struct(offer IS NOT NULL AS kept, NULL AS via, hops + offer AS hops, offered_origin AS origin),
                struct(fate = 'bypassed' AS kept, one_end AS via, hops + one_hops AS hops, NULL AS origin),
                struct(fate = 'bypassed' AS kept, other_end AS via, hops + other_hops AS hops, NULL AS origin)
            ))""",
        )
        grouped = candidates.filter("kept AND NOT via <=> node").groupBy("node", "via")
        return grouped.agg(F.min(struct("hops", "origin")).alias("best")).select(
            "node", "via", "best.*"
        )

    symmetric_edges = edges.filter("source != target").selectExpr(
        "inline(array(struct(source AS node, target AS via), struct(target AS node, source AS via)))",
        "1L AS hops",
    )
    distances = origins.selectExpr("node", "0L AS hops", "node AS origin")
    # Distances are only ever added or improved, so unchanged metrics imply that no edge can be relaxed further.
    metric_exprs = {
        "offers": count("origin"),
        "hops": expr("sum(if(via IS NULL, hops, 0))"),
        "origins": expr("sum(CAST(origin AS DECIMAL(28, 0)))"),
    }
    state, converged = _compress_paths(
        symmetric_edges.unionByName(distances, allowMissingColumns=True).distinct(),
        step,
        metric_exprs,
        unchanged,
    )
    distances = state.filter("via IS NULL").select("node", "hops", "origin")
    if not converged:
        distances = _propagate_shortest_paths(
            state.filter("via IS NOT NULL").drop("origin"), distances
        )
    return distances.selectExpr("node", "CAST(hops AS INT) AS hops", "origin")


def _compress_paths(
    initial_state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    metric_exprs: Mapping[str, Column],
    has_converged: Callable[[Metrics | None, Metrics], bool],
) -> tuple[DataFrame, bool]:
    """Apply ``step`` to the full state until it converges or compression stalls, and return ``(state, converged)``.

    Compression is making progress while the longest edge grows geometrically, which can only last for about log n
    iterations.
    """
    max_hops_history, convergence_history = [], []

    def should_stop(previous: Metrics | None, current: Metrics) -> bool:
        max_hops_history.append(current["longest"])
        convergence_history.append(
            has_converged(
                *[
                    metrics and {name: metrics[name] for name in metric_exprs}
                    for metrics in (previous, current)
                ]
            )
        )
        return convergence_history[-1] or max(
            max_hops_history
        ) < _MIN_GROWTH_FACTOR ** (len(max_hops_history) - _WARMUP_ITERATIONS)

    # Cap the length because edges along a cycle keep growing. An acyclic path has a compressed edge at each skipped node.
    progress_exprs = {
        "longest": expr(
            "least(max(if(via IS NULL, 0, hops)), 1 + count_if(via IS NOT NULL AND hops > 1))"
        )
    }
    return (
        iterate(initial_state, step, {**metric_exprs, **progress_exprs}, should_stop),
        convergence_history[-1],
    )


def _compute_topological_depths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, depth`` for the ``nodes(node, links, floor)`` that reach no cycle over ``edges(node, via, hops)``.

    As in Kahn's algorithm, each node starts with one unresolved dependency per outgoing edge. Resolving a node
    decrements the counts of its dependents, and a node is resolved once its count reaches zero.
    """
    node_type = nodes.schema["node"].dataType.simpleString()
    dependency_deltas = AppendOnlyTable(
        edges.sparkSession, f"node {node_type}, owed bigint, depth bigint"
    )
    resolved_nodes = AppendOnlyTable(
        edges.sparkSession, f"node {node_type}, depth bigint"
    )

    def aggregate_deltas(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("node").agg(
            F.sum("owed").alias("owed"), F.max("depth").alias("depth")
        )

    target_nodes = edges.selectExpr("via AS node", "0L AS owed", "0L AS depth")
    updated_nodes = dependency_deltas.append(
        aggregate_deltas(nodes.toDF(*target_nodes.columns).union(target_nodes))
    )
    while updated_nodes is not None:
        ready_nodes = aggregate_deltas(
            dependency_deltas.read().join(updated_nodes, "node", "left_semi")
        ).filter("owed = 0")
        if (frontier := resolved_nodes.append(ready_nodes.drop("owed"))) is None:
            break
        resolved_edges = skew_aware_join(
            edges, frontier.toDF("via", "depth"), ["via"], spread_by="node", how="inner"
        )
        updated_nodes = dependency_deltas.append(
            aggregate_deltas(
                resolved_edges.selectExpr(
                    "node", "-1L AS owed", "depth + hops AS depth"
                )
            )
        )
    return resolved_nodes.read()


def _propagate_shortest_paths(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return each node's minimum ``hops, origin``, relaxing ``edges(node, via, hops)`` only from newly improved nodes."""
    min_distance = F.min(struct("hops", "origin")).alias("best")
    distance_log = AppendOnlyTable(edges.sparkSession, distances.schema.toDDL())
    frontier = distance_log.append(distances)
    while frontier is not None:
        frontier_edges = skew_aware_join(
            edges,
            frontier.toDF("via", "so_far", "origin"),
            ["via"],
            spread_by="node",
            how="inner",
        )
        candidates = materialize(
            frontier_edges.withColumn("hops", expr("hops + so_far"))
            .groupBy("node")
            .agg(min_distance),
            "offers",
        )
        current_best = (
            distance_log.read()
            .join(candidates, "node", "left_semi")
            .groupBy("node")
            .agg(min_distance)
            .toDF("node", "held")
        )
        improved = candidates.join(current_best, "node", "left").filter(
            "held IS NULL OR best < held"
        )
        frontier = distance_log.append(improved.select("node", "best.*"))
    return (
        distance_log.read().groupBy("node").agg(min_distance).select("node", "best.*")
    )


def _summarize_neighbors(state: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each node's out-degree (``links``), its edges to its lowest and highest neighbors, and ``extra_aggs``.

    The node column is renamed to ``via``, the join key for incoming edges.
    """
    summary = state.groupBy("node").agg(
        count("via").alias("links"),
        F.min("via").alias("one_end"),
        min_by("hops", "via").alias("one_hops"),
        F.max("via").alias("other_end"),
        max_by("hops", "via").alias("other_hops"),
        *extra_aggs,
    )
    return summary.withColumnRenamed("node", "via")
