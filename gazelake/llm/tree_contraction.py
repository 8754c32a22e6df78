"""Subtree sums over a forest, computed by parallel tree contraction.

See Miller and Reif, "Parallel Tree Contraction and Its Application" (1985). Each round first *rakes* all leaves into
their parents, then *compresses* chains by splicing out non-adjacent nodes that have a single child.
Each round removes a constant fraction of the nodes, so the number of rounds is logarithmic in the forest size,
regardless of depth. Removed nodes are then restored in reverse order, each adding the total of its former child.

A node stores only its child count and the XOR of its child ids, which equals the child's id once only one remains.
Both support partial aggregation, so no join key occurs more than twice and the children of a high-degree node are
never collected. Contracting and expanding a round each cost time linear in the remaining nodes, so total work is linear.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from gazelake.scratch import materialize

# Coalesce the forest into fewer files as it shrinks: below this many nodes, a task is not worth its overhead.
_MIN_NODES_PER_TASK = 10_000


def compute_subtree_sums(nodes: DataFrame, figures: Mapping[str, Column]) -> DataFrame:
    """Return the nodes with ``n_children`` and the sum of each metric over the node and its descendants.

    ``nodes`` has a unique long ``node`` and its ``parent``, which is null for a root. The metrics in ``figures`` are
    numeric expressions over its columns and ``n_children``; nulls count as 0. Raises ``ValueError`` on a cycle.
    """
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children"), bit_xor("node").alias("child_ids")
    )
    enriched = (
        nodes.drop("n_children", "child_ids")
        .join(child_stats, "node", "left")
        .fillna(0, child_stats.columns[1:])
    )
    original_columns = enriched.drop("child_ids", *figures).columns
    sums = [f"sum_{i}" for i in range(len(figures))]
    forest = enriched.select(
        *["node", "parent", "n_children", "child_ids"],
        lit(False).alias("removed"),
        struct(*original_columns).alias("original"),
        *[
            coalesce(metric, lit(0)).alias(name)
            for name, metric in zip(sums, figures.values())
        ],
    )
    totals = _expand_forest(_contract_forest(forest, sums), sums)
    return totals.select(
        "original.*",
        *[col(name).alias(metric_name) for name, metric_name in zip(sums, figures)],
    )


def _contract_forest(forest: DataFrame, sums: Sequence[str]) -> list[DataFrame]:
    """Return the materialized forest after each round, including the nodes ``removed`` in that round.

    Only roots remain after the last round. The first contains every node, so it alone keeps the ``original`` columns.
    """
    rounds = []
    num_partitions = None
    is_pending = ~col("removed") & col("parent").isNotNull()
    for seed in itertools.count():
        raked = _remove_nodes(forest, col("n_children") == 0, sums)
        compressed = _remove_nodes(
            raked, (col("n_children") == 1) & _has_local_max_priority(seed), sums
        )
        conditions = {
            "left": is_pending,
            "staying": ~col("removed"),
            "cycles": col("node") == col("parent"),
        }
        observation = Observation()
        observed = compressed.observe(
            observation,
            *[count_if(cond).alias(name) for name, cond in conditions.items()],
        )
        rounds.append(
            materialize(
                observed.coalesce(num_partitions) if num_partitions else observed
            )
        )
        if observation.get["cycles"]:
            raise ValueError(
                "the nodes do not form a forest: one of them is its own ancestor"
            )
        if not observation.get["left"]:
            return rounds
        forest = rounds[-1].where(~col("removed")).drop("original")
        num_partitions = math.ceil(observation.get["staying"] / _MIN_NODES_PER_TASK)


def _has_local_max_priority(seed: int) -> Column:
    """Return a predicate that selects about a third of the nodes in a chain, and never two adjacent ones."""
    node_hash, parent_hash, child_hash = (
        xxhash64(lit(seed), name) for name in ("node", "parent", "child_ids")
    )
    return (node_hash > parent_hash) & (node_hash > child_hash)


def _remove_nodes(
    forest: DataFrame, condition: Column, sums: Sequence[str]
) -> DataFrame:
    """Mark matching non-root nodes as ``removed``, moving their sums and their child, if any, to the parent."""
    node = col("node")
    parent = col("parent")
    child = col("child_ids")
    should_remove = condition & parent.isNotNull() & ~col("removed")
    receivers = array_compact(array(parent, when(col("n_children") == 1, child)))
    messages = forest.where(should_remove).select(
        "*", posexplode(receivers).alias("downward", "receiver")
    )
    to_parent = col("downward") == 0
    deltas = messages.groupBy(col("receiver").alias("node")).agg(
        struct(
            F.max(when(~to_parent, parent)).alias("parent"),
            F.sum(when(to_parent, col("n_children") - 1)).alias("n_children"),
            bit_xor(when(to_parent, node.bitwiseXOR(child))).alias("child_ids"),
            *[F.sum(when(to_parent, col(name))).alias(name) for name in sums],
        ).alias("news")
    )

    def get_delta(name: str) -> Column:
        return coalesce(f"news.{name}", lit(0))

    updates = {name: col(name) + get_delta(name) for name in ("n_children", *sums)} | {
        "parent": coalesce("news.parent", parent),
        "child_ids": child.bitwiseXOR(get_delta("child_ids")),
        "removed": col("removed") | should_remove,
    }
    return forest.join(deltas, "node", "left").withColumns(updates).drop("news")


def _expand_forest(rounds: Sequence[DataFrame], sums: Sequence[str]) -> DataFrame:
    """Return every node with its totals, by joining each round in reverse order to the next round's totals.

    A node that survived the round looks up its own totals, a spliced node adds its child's totals to its sums, and
    a raked leaf's sums are already final.
    """
    totals, removed = rounds[-1], col("removed")
    join_key = when(removed & (col("n_children") == 1), col("child_ids")).otherwise(
        col("node")
    )
    total_exprs = {
        name: when(removed, col(name)).otherwise(0) + coalesce(f"known.{name}", lit(0))
        for name in sums
    }
    for forest in reversed(rounds[:-1]):
        next_totals = materialize(
            totals.select(col("node").alias("source"), struct(*sums).alias("known"))
        )
        totals = (
            forest.withColumn("source", join_key)
            .join(next_totals, "source", "left")
            .withColumns(total_exprs)
        )
    return totals
