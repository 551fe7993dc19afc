"""Graph traversals that need O(log depth) iterations and have no depth limit.

Each iteration materializes the active nodes to the shared scratch directory. The transitive
closure is never computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgerflow.functions.logic import explode_records, record
from ledgerflow.scaling.joins import broadcast_if_small, is_broadcastable, lookup_join
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import WriteResult


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` pointers.

    ``nodes`` has one row per node, with a ``mark`` of any type. Every non-null parent must exist
    as a node. The result has each node's root (``top``), its distance to the root (``depth``) and
    the root's ``mark``, all null if the path enters a cycle. Other columns are passed through.

    Uses pointer jumping: each iteration doubles the distance covered by an unresolved node. Depths
    are contiguous, so once an iteration resolves no nodes, only cycles and the paths leading into
    them remain.
    """
    passthrough_cols = [
        name for name in nodes.columns if name not in ("parent", "mark")
    ]
    is_resolved = col("finished")
    unresolved_count = count_if(~is_resolved)
    initial = nodes.select(
        *passthrough_cols,
        coalesce("parent", "node").alias("top"),
        col("parent").isNotNull().cast("long").alias("depth"),
        col("parent").isNull().alias("finished"),
        "mark",
    )
    state = materialize(initial, "chains", unfinished=unresolved_count)
    resolved = state.rows.filter(is_resolved)
    while 0 < state.metrics["unfinished"] < state.count:
        unresolved = state.rows.filter(~is_resolved)
        ancestors = resolved.unionByName(unresolved).select(
            col("node").alias("top"),
            struct("top", "depth", "finished", "mark").alias("ahead"),
        )
        if is_broadcastable(unresolved, state.metrics["unfinished"]):
            joined = ancestors.join(broadcast(unresolved), "top")
        else:
            joined = lookup_join(
                unresolved, ancestors, ["top"], "inner", salt_by=["node"]
            )
        depth = (col("depth") + col("ahead.depth")).alias("depth")
        updated = joined.select(
            *passthrough_cols, "ahead.top", depth, "ahead.finished", "ahead.mark"
        )
        state = materialize(updated, "chains", unfinished=unresolved_count)
        resolved = resolved.unionByName(state.rows.filter(is_resolved))
    rootless_nodes = state.rows.filter(~is_resolved).select(*passthrough_cols)
    return resolved.drop("finished").unionByName(
        rootless_nodes, allowMissingColumns=True
    )


def descendant_sums(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum each weight column over the descendants of every ``node``, excluding the node itself.

    ``nodes`` has one row per node, with non-null weights. Every non-null parent must exist as a
    node. For a node in a cycle, every other node in or leading into that cycle is counted once.

    After k iterations, a node holds the sums for nodes fewer than 2**k levels below it, points to
    its ancestor 2**k levels above, and tracks the minimum node ID on that path. Iteration stops
    when the set of referenced ancestors stops shrinking, leaving only cycles, and each cycle has
    converged on its minimum node ID. Nodes with no incoming or outgoing pointer become inactive.
    """
    initial = nodes.select(
        "node",
        col("parent").alias("ancestor"),
        col("node").alias("lowest"),
        lit(True).alias("reached"),
        struct(*weight_cols).alias("own"),
        *weight_cols,
    )
    state = materialize(
        initial, "subtrees", pointing=count("ancestor"), reached=count("*")
    )
    is_active = col("reached") | col("ancestor").isNotNull()
    result_dfs = []
    while state.metrics["pointing"]:
        prev_reached_count = state.metrics["reached"]
        result_dfs.append(state.rows.filter(~is_active))
        state = _pointer_jump(
            state.rows.filter(is_active), prev_reached_count, weight_cols
        )
        if (
            state.metrics["reached"] == prev_reached_count
            and not state.metrics["unsettled"]
        ):
            break

    if state.metrics["pointing"]:
        result_dfs.append(state.rows.filter(~col("reached")))
        result_dfs.append(
            _resolve_cycle_nodes(state.rows, state.metrics["reached"], weight_cols)
        )
    else:
        result_dfs.append(state.rows)
    exclusive_sums = [
        (col(name) - col("own")[name]).alias(name) for name in weight_cols
    ]
    return reduce(
        DataFrame.unionByName, (df.select("node", *exclusive_sums) for df in result_dfs)
    )


def _pointer_jump(
    nodes: DataFrame, reached_count: int, weight_cols: Sequence[str]
) -> WriteResult:
    """Add each node's sums to its ancestor, then advance its pointer to the ancestor's ancestor."""
    has_ancestor = col("ancestor").isNotNull()
    incoming_sums = (
        nodes.filter(has_ancestor)
        .groupBy(col("ancestor").alias("node"))
        .agg(struct(*(F.sum(name).alias(name) for name in weight_cols)).alias("below"))
    )
    is_reached = col("below").isNotNull()
    updated = (
        _join_ancestors(nodes, reached_count)
        .unionByName(nodes.filter(~has_ancestor), allowMissingColumns=True)
        .join(broadcast_if_small(incoming_sums, reached_count), "node", "left")
        .select(
            "node",
            "ahead.ancestor",
            least("lowest", "ahead.lowest").alias("lowest"),
            is_reached.alias("reached"),
            (is_reached & (col("ahead.lowest") < col("lowest"))).alias("unsettled"),
            "own",
            *(
                coalesce(col(name) + col("below")[name], name).alias(name)
                for name in weight_cols
            ),
        )
    )
    return materialize(
        updated,
        "subtrees",
        pointing=count("ancestor"),
        reached=count_if("reached"),
        unsettled=count_if("unsettled"),
    )


def _join_ancestors(nodes: DataFrame, reached_count: int) -> DataFrame:
    """Return the nodes that have an ancestor, with that ancestor's state in an ``ahead`` struct."""
    ancestors = nodes.filter("reached").select(
        col("node").alias("ancestor"), struct("ancestor", "lowest").alias("ahead")
    )
    descendants = nodes.filter(col("ancestor").isNotNull())
    return lookup_join(
        descendants, ancestors, ["ancestor"], "inner", dimension_rows=reached_count
    )


def _resolve_cycle_nodes(
    nodes: DataFrame, reached_count: int, weight_cols: Sequence[str]
) -> DataFrame:
    """Return the nodes in cycles, replacing their overcounted sums with per-cycle totals."""
    cycle_totals = (
        _join_ancestors(nodes, reached_count)
        .groupBy(col("ahead.lowest").alias("lowest"))
        .agg(*(F.sum(col("own")[name]).alias(name) for name in weight_cols))
    )
    cycle_nodes = nodes.filter("reached").drop(*weight_cols)
    return lookup_join(
        cycle_nodes, cycle_totals, ["lowest"], "inner", dimension_rows=reached_count
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    A component is identified by the ID of one of its nodes.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node
    into the neighbour with the lowest hash, which removes a constant fraction of the nodes for any
    graph topology. The mappings are then composed in reverse, starting with the last and smallest.
    """
    mappings: list[WriteResult] = []
    remaining = materialize(_simple_edges(edges), "edges")
    while remaining.count:
        mapping = materialize(
            _lowest_neighbours(remaining.rows, seed=len(mappings)), "merges"
        )
        mappings.append(mapping)
        contracted = remaining.rows
        for endpoint in ("a", "b"):
            contracted = _relabel(contracted, endpoint, mapping.rows, mapping.count)
        remaining = materialize(_simple_edges(contracted), "edges")
    if not mappings:
        return remaining.rows.toDF("node", "component")

    def compose(later: WriteResult, earlier: WriteResult) -> WriteResult:
        return materialize(
            _relabel(earlier.rows, "component", later.rows, later.count), "merges"
        )

    return reduce(compose, reversed(mappings)).rows


def _simple_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (col("a"), col("b"))
    neighbours = explode_records(
        record(node=src, other=dst) for src in endpoints for dst in endpoints
    )
    representative = min_by("other", xxhash64(lit(seed), "other"))
    return (
        edges.select(neighbours).groupBy("node").agg(representative.alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, mapping_count: int
) -> DataFrame:
    """Replace each node ID in ``column`` with its representative from ``mapping``, if any."""
    joined = lookup_join(
        df, mapping.toDF(column, "_merged"), [column], dimension_rows=mapping_count
    )
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)
