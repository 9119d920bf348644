"""Iterative graph algorithms whose number of iterations is logarithmic in the graph's depth.

Each iteration is materialized to shared storage, which truncates lineage and survives executor
loss.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from holdback.operators.sizing import prepare_skew_join_lookup, get_max_rows_per_task
from holdback.operators.skew import join_skewed
from holdback.storage.scratch import materialize

_SUM_TYPE = "decimal(38,2)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node id) and component ``size``.

    ``edges`` has two columns of 64-bit ids. Nodes that have only self-loops are excluded.
    """
    labels = compute_component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(prepare_skew_join_lookup(components), "label").select(
        "node", "component", "size"
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each connected ``node`` to its component's ``label``.

    The label is an arbitrary node of the component. Each iteration maps every node to a
    representative that it is known to be connected to, then contracts the graph to those
    representatives. They are chosen by a hash that is reseeded every iteration, so long chains
    shrink by a steady factor regardless of id order. Once the remaining edges fit in one task, a
    single union-find in that task completes the labeling.
    """
    graph, mappings = _materialize_edges(edges), []
    while num_edges := graph.count():
        is_last = num_edges <= get_max_rows_per_task(edges.sparkSession)
        partitioned = graph.coalesce(1) if is_last else graph
        mapping = materialize(_choose_representatives(partitioned, seed=len(mappings)))
        mappings.append(mapping)
        if is_last:
            break
        a_relabeled = join_skewed(graph, mapping.toDF("a", "new_a"), ["a"])
        relabeled = join_skewed(
            materialize(a_relabeled), mapping.toDF("b", "new_b"), ["b"]
        )
        graph = _materialize_edges(relabeled.select("new_a", "new_b"))

    labels = mappings.pop() if mappings else graph.toDF("node", "label")
    for mapping in reversed(mappings):
        composed = join_skewed(
            mapping, labels.toDF("label", "later"), ["label"], "left"
        )
        labels = materialize(composed.selectExpr("node", "nvl(later, label) AS label"))
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.toDF("a", "b").where("a <> b").select(least("a", "b"), greatest("a", "b"))
    )
    return materialize(ordered.toDF("a", "b").distinct())


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    batch_size = get_max_rows_per_task(graph.sparkSession)

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def find_local_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Label each node with the lowest-ranked node reachable within its batch of edges."""
        for batch in combine_batches(batches):
            endpoints = np.concatenate([batch["a"], batch["b"]])
            ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])
            nodes, first_index, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(ranks[first_index], kind="stable")
            nodes = nodes[rank_order]
            a, b = np.split(np.argsort(rank_order)[inverse], 2)
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch({"node": nodes, "label": nodes[parent]})

    ranked = graph.select(
        "*", *(xxhash64(lit(seed), end).alias(f"rank_{end}") for end in "ab")
    )
    local_labels = ranked.mapInArrow(find_local_labels, "node bigint, label bigint")
    min_rank_label = min_by("label", xxhash64(lit(seed), "label"))
    return local_labels.groupBy("node").agg(min_rank_label.alias("label"))


def roll_up(tree: DataFrame) -> DataFrame:
    """Roll amounts up a hierarchy. ``tree`` has the columns ``node``, ``parent`` and ``amount``.

    ``parent`` must be null or an existing node. The result adds each node's ``root`` and ``depth``,
    both null for nodes in or below a cycle, and the ``size`` and ``total`` of its subtree: the node
    itself and all its descendants.

    Uses pointer jumping rather than building ancestor lists. Each node keeps one ancestor pointer,
    ``up``, whose distance doubles every iteration, and the sums over its descendants closer than
    that distance. An iteration adds those sums to the ancestor, then replaces the node's pointer
    with the ancestor's.
    """
    state = materialize(
        tree.selectExpr(
            "node",
            "amount",
            "parent AS up",
            "if(parent IS NULL, node, NULL) AS root",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "node AS lowest",
            "1L AS size",
            f"CAST(amount AS {_SUM_TYPE}) AS total",
        )
    )
    finished, prev_num_reached = [], None
    while True:
        state = materialize(_pointer_jump(state))
        progress = state.agg(count("up"), count_if("reached"), count_if("lowered"))
        num_active, num_reached, num_lowered = progress.first()
        # Only nodes in a cycle remain pointer targets indefinitely. The loop has converged once the
        # number of targets and the lowest id on each node's path both stop changing.
        if not num_active or (num_reached == prev_num_reached and not num_lowered):
            break
        prev_num_reached = num_reached
        finished.append(state.where("up IS NULL AND NOT reached"))
        state = state.where("up IS NOT NULL OR reached")

    columns = ("node", "amount", "root", "depth", "size", "total")
    rooted = reduce(DataFrame.union, finished, state.where("up IS NULL")).select(
        *columns
    )
    return rooted.union(_resolve_cycles(state.where("up IS NOT NULL")).select(*columns))


def _pointer_jump(state: DataFrame) -> DataFrame:
    descendant_sums = (
        state.where("up IS NOT NULL")
        .groupBy(col("up").alias("node"))
        .agg(F.sum("size").alias("more_size"), F.sum("total").alias("more_total"))
    )
    ancestors = state.selectExpr(
        "node AS target", "struct(up, root, depth, lowest) AS above"
    )
    # A node that has found its root joins to itself, which avoids skew from null join keys.
    return (
        state.withColumn("target", coalesce("up", "node"))
        .join(ancestors, "target", "left")
        .join(descendant_sums, "node", "left")
        .selectExpr(
            "node",
            "amount",
            "above.up",
            "above.root",
            "depth + if(up IS NULL, 0, above.depth) AS depth",
            "least(lowest, above.lowest) AS lowest",
            "size + nvl(more_size, 0) AS size",
            "total + nvl(more_total, 0) AS total",
            "more_size IS NOT NULL AS reached",
            "above.lowest < lowest AS lowered",
        )
    )


def _resolve_cycles(unrooted: DataFrame) -> DataFrame:
    """Give each cycle member the sums over its cycle and all descendants, counting nodes once."""
    cycle_ids = unrooted.where("reached").selectExpr("node AS up", "lowest AS loop")
    nodes = unrooted.join(cycle_ids, "up")
    cycle_totals = nodes.groupBy("loop").agg(
        count("*").alias("loop_size"), F.sum("amount").alias("loop_total")
    )
    return nodes.join(prepare_skew_join_lookup(cycle_totals), "loop").withColumns(
        {
            "depth": lit(None).cast("long"),
            "size": expr("if(reached, loop_size, size)"),
            "total": expr("if(reached, loop_total, total)"),
        }
    )
