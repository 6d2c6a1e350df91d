"""Graph algorithms implemented as iterative joins.

Paths are traversed by pointer doubling: each iteration doubles the distance every pointer spans, so
a path of length n takes about log2(n) iterations, each with one row per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.session import checkpoint, materialize, run_with_metrics

_STEPS_PER_CHECKPOINT = 6


def _checkpoint_iteration(
    state_df: DataFrame, is_active: Column
) -> tuple[DataFrame, bool]:
    """Materialize an iteration's state and return it with whether any node is still active."""
    materialized_df, (num_active,) = run_with_metrics(
        materialize, state_df, F.count_if(is_active)
    )
    return materialized_df, num_active > 0


def functional_graph_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a graph in which each ``node`` has at most one ``target``.

    Every target must be listed as a node. Cycles of any length are allowed. Returns ``node`` and
    ``component``: the sink that the node's path reaches, or the smallest node of the cycle it enters.
    """
    initial_df = edges_df.select(
        "node",
        F.coalesce("target", "node").alias("ahead"),
        F.col("node").alias("lowest"),
        F.when(F.col("target").isNull(), F.col("node")).alias("component"),
    )
    state_df, has_active_nodes = _checkpoint_iteration(
        initial_df, F.isnull("component")
    )
    # Converged once no node finds a smaller node downstream and doubling the distance leaves its
    # component unchanged: every pointer has then reached a sink or a cycle.
    downstream_min = F.col("found")
    has_changed = (downstream_min < F.col("lowest")) | ~downstream_min.eqNullSafe(
        F.col("component")
    )
    while has_active_nodes:
        successors_df = state_df.select(
            F.col("node").alias("ahead"),
            F.col("ahead").alias("further"),
            F.col("lowest").alias("found"),
        )
        next_state_df = state_df.join(successors_df, "ahead").select(
            "node",
            F.col("further").alias("ahead"),
            F.least("lowest", downstream_min).alias("lowest"),
            downstream_min.alias("component"),
            has_changed.alias("changed"),
        )
        state_df, has_active_nodes = _checkpoint_iteration(
            next_state_df, F.col("changed")
        )
    return state_df.select("node", "component")


def compute_tree_stats(forest_df: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``root``, ``depth`` and count of ``descendants`` from ``parent`` links.

    Parents must be listed as nodes and must not form a cycle. Descendants are counted by propagating
    subtotals upwards, which avoids materializing the transitive closure.
    """
    # Invariant at stride s: `ancestor` is exactly s levels up, `root` is the highest node within s
    # levels, and `below` counts the nodes fewer than s levels down, including the node itself.
    initial_df = forest_df.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("depth"),
        F.lit(1).cast("long").alias("below"),
    )
    has_ancestor = F.col("ancestor").isNotNull()
    state_df, has_active_nodes = _checkpoint_iteration(initial_df, has_ancestor)
    while has_active_nodes:
        ancestors_df = state_df.select(
            F.col("node").alias("root"),
            F.struct("ancestor", "root", "depth").alias("above"),
        )
        subtotals_df = (
            state_df.filter(has_ancestor)
            .groupBy(F.col("ancestor").alias("node"))
            .agg(F.sum("below").alias("deeper"))
        )
        next_state_df = (
            state_df.join(ancestors_df, "root")
            .join(subtotals_df, "node", "left")
            .select(
                "node",
                "above.ancestor",
                "above.root",
                (F.col("depth") + F.col("above.depth")).alias("depth"),
                (F.col("below") + F.coalesce("deeper", F.lit(0))).alias("below"),
            )
        )
        state_df, has_active_nodes = _checkpoint_iteration(next_state_df, has_ancestor)
    return state_df.select(
        "node", "root", "depth", (F.col("below") - 1).alias("descendants")
    )


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` over edges ``source``, ``target``, ``weight``.

    Self-loops are ignored, and a dangling node distributes its score over all nodes. Every
    ``score`` is within the relative ``tolerance`` of the exact solution.

    PageRank is the solution of ``x = 1 + damping * inflow(x)``, normalized to sum to 1, which needs
    no term for dangling nodes. Any ``x`` solves that exactly if each node's 1 is replaced by
    ``x - damping * inflow(x)``. So when these implied constants agree to within the tolerance,
    every score is within the tolerance too.
    """
    links_df = edges_df.filter(F.col("source") != F.col("target"))
    outflow_df = links_df.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions_df = links_df.join(outflow_df, "source").select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    # A zero-weight self-loop keeps every node in the result and carries its previous scores forward.
    links_df = materialize(
        transitions_df.union(nodes_df.select("node", "node", F.lit(0.0)))
    )
    score = F.col("score")
    is_self_loop = F.col("node") == F.col("target")
    damped_inflow = damping * F.sum(score * F.col("share"))
    update_aggregates = [
        (1 + damped_inflow).alias("score"),
        (F.sum(F.when(is_self_loop, score)) - damped_inflow).alias("implied"),
        F.sum(F.when(is_self_loop, F.col("start"))).alias("start"),
    ]
    convergence_metrics = [F.min("implied"), F.max("implied"), F.sum(score)]
    # Between checkpoints the slowest error term decays by a factor of `damping ** steps`.
    # Extrapolating with half that factor saves a third of the iterations and still converges.
    decay = damping**_STEPS_PER_CHECKPOINT / 2
    momentum = decay / (1 - decay) if decay < 1 / 4 else 0.0

    scores_df = nodes_df.select("node", F.lit(1 / (1 - damping)).alias("score"))
    while True:
        scores_df = scores_df.withColumn("start", score)
        for _ in range(_STEPS_PER_CHECKPOINT):
            # Each iteration leaves scores partitioned by node, so this join does not shuffle them.
            contributions_df = links_df.join(scores_df.hint("shuffle_hash"), "node")
            scores_df = (
                contributions_df.groupBy("target")
                .agg(*update_aggregates)
                .withColumnRenamed("target", "node")
            )
        scores_df, (min_implied, max_implied, total) = run_with_metrics(
            checkpoint, scores_df, *convergence_metrics
        )
        if total is None or max_implied <= min_implied * (1 + tolerance):
            return scores_df.select("node", (score / F.lit(total)).alias("score"))
        scores_df = scores_df.select(
            "node", (score + momentum * (score - F.col("start"))).alias("score")
        )
