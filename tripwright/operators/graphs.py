"""Iterative graph algorithms on edge lists. Iterations are materialized to avoid recomputation."""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.sieve import apply_bloom_filter
from tripwright.scratch import keeps_only_result, materialize, materialize_with_metrics

_MIXED_GUESSES = 6
_MIXED_PASSES = 40

# Each iteration contracts a third of a long chain. Below this fraction, most chains are short.
_LEAST_BRIDGED = 0.25


@keeps_only_result
def shortest_paths(links: DataFrame, origin: Column) -> DataFrame:
    """Return the minimum ``cost`` of reaching each ``node`` from the constant node ``origin``.

    ``links`` has ``source``, ``target`` and a positive ``cost``. Each iteration relaxes only the
    outgoing edges of nodes whose cost improved in the previous one.
    """
    origin_df = links.sparkSession.range(1, numPartitions=1).select(
        origin.alias("node"), F.lit(0.0).alias("cost"), F.lit(False).alias("improved")
    )
    neighbours = links.filter(F.col("source") == origin).select(
        "target", "cost", F.lit(True)
    )
    min_costs = origin_df.union(neighbours)
    improved_count = 1
    while improved_count:
        frontier = min_costs.filter("improved").select(
            F.col("node").alias("source"), F.col("cost").alias("so_far")
        )
        candidates = links.join(frontier, "source").select(
            F.col("target").alias("node"),
            (F.col("so_far") + F.col("cost")).alias("offer"),
        )
        current_cost = F.min("cost")
        new_cost = F.min("offer")
        min_costs, metrics = materialize_with_metrics(
            min_costs.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.least(current_cost, new_cost).alias("cost"),
                F.coalesce(new_cost < current_cost, current_cost.isNull()).alias(
                    "improved"
                ),
            ),
            improved=F.count_if("improved"),
        )
        improved_count = metrics["improved"]
    return min_costs.drop("improved")


@keeps_only_result
def stationary_shares(moves: DataFrame, follow: float, tolerance: float) -> DataFrame:
    """Compute weighted PageRank, returning each ``node``'s stationary probability as ``share``.

    ``moves`` has ``source``, ``target`` and ``weight``. The random walk follows an edge with
    probability ``follow`` (the damping factor). Otherwise, and at dangling nodes, it teleports to
    a random node. Every share is accurate to within the relative ``tolerance``.

    The shares are proportional to the visit counts under uniform teleportation. Each iteration
    computes the teleport mass each node would need for the current estimate to be exact. Once
    those masses agree to within the tolerance, every share is within tolerance of its true value.
    """
    nodes, links = _remove_self_loops(moves, follow)
    estimate = nodes.withColumn("visits", F.lit(1.0))
    accelerator = _AndersonAccelerator()
    for step in itertools.count():
        inflows = links.join(
            estimate.selectExpr("node AS source", "visits"), "source"
        ).selectExpr("target AS node", f"visits * chance AS arrivals_{step}")
        combined = estimate.unionByName(inflows, allowMissingColumns=True)
        sums = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in combined.columns[1:]
        )
        evaluated, metrics = materialize_with_metrics(
            combined.groupBy("node")
            .agg(*sums)
            .selectExpr("*", f"visits - arrivals_{step} AS jumps_{step}"),
            low=F.min(f"jumps_{step}"),
            high=F.max(f"jumps_{step}"),
            total=F.expr("sum(visits * stays)"),
            **accelerator.measures(step),
        )
        if (
            metrics["total"] is None
            or metrics["high"] - metrics["low"] <= tolerance * metrics["low"]
        ):
            share = F.expr("visits * stays") / F.lit(metrics["total"])
            return evaluated.select("node", share.alias("share"))
        estimate = evaluated.selectExpr(
            "node", "stays", *accelerator.next_guess(step, metrics)
        )


def _remove_self_loops(moves: DataFrame, follow: float) -> tuple[DataFrame, DataFrame]:
    """Collapse self-loops into a single visit, since iterating over them converges slowly.

    Returns each ``node`` with its mean steps per visit (``stays``), and the remaining edges with
    their transition probability (``chance``).
    """
    is_loop = F.col("source") == F.col("target")
    exit_weight = F.sum("weight") - follow * F.sum(
        F.when(is_loop, F.col("weight")).otherwise(0)
    )
    sources = moves.groupBy("source").agg(
        exit_weight.alias("leaving"), (F.sum("weight") / exit_weight).alias("stays")
    )
    probability = (follow * F.col("weight") / F.col("leaving")).alias("chance")
    links = (
        moves.filter(~is_loop)
        .join(sources, "source")
        .select("source", "target", probability)
    )
    nodes = sources.selectExpr("source AS node", "stays").union(
        moves.selectExpr("target", "1D")
    )
    return nodes.groupBy("node").agg(F.max("stays").alias("stays")), materialize(links)


class _AndersonAccelerator:
    """Anderson acceleration: combine recent estimates so the teleport mass is closest to uniform.

    This halves the iteration count on real graphs but is not guaranteed to converge, so it falls
    back to plain power iteration after ``_MIXED_PASSES`` iterations.
    """

    def __init__(self) -> None:
        self._steps: list[int] = []
        self._means: dict[int, float] = {}
        self._products: dict[tuple[int, int], float] = {}

    def measures(self, step: int) -> dict[str, Column]:
        self._steps = [*self._steps, step][-_MIXED_GUESSES:]
        products = {
            f"with_{k}": F.expr(f"avg(jumps_{step} * jumps_{k})") for k in self._steps
        }
        return {"mean": F.avg(f"jumps_{step}"), **products}

    def next_guess(self, step: int, metrics: dict) -> list[str]:
        """Return SQL expressions for the next ``visits`` and the history columns to retain."""
        if step >= _MIXED_PASSES:
            self._steps = []
            return [f"arrivals_{step} + {metrics['mean']!r}D AS visits"]
        steps = self._steps
        self._means[step] = metrics["mean"]
        for k in steps:
            self._products[step, k] = self._products[k, step] = metrics[f"with_{k}"]
        gram = [[self._products[i, k] for k in steps] for i in steps]
        weights = np.linalg.lstsq(gram, [self._means[k] for k in steps], rcond=1e-14)[
            0
        ].tolist()
        terms = " + ".join(
            f"{weight!r}D * arrivals_{k}" for weight, k in zip(weights, steps)
        )
        return [
            f"1 + {terms} AS visits",
            *(f"{c}_{k}" for k in steps for c in ("arrivals", "jumps")),
        ]


@keeps_only_result
def follow_to_start(links: DataFrame) -> DataFrame:
    """Return, for each ``node`` of disjoint chains, its chain's ``start`` and the ``steps`` to it.

    ``links`` has ``node`` and ``previous`` for every node that is not a start. This is list
    ranking: chains are first contracted by splicing out nodes. The data shrinks geometrically, so
    each edge is shuffled only a few times regardless of chain length. The remaining nodes are
    resolved by pointer jumping, and the contracted nodes are then restored in reverse order.
    """
    links = links.filter("node IS NOT NULL").selectExpr(
        "node", "previous AS start", "1 AS steps"
    )
    levels, total = [], 0
    while True:
        grouped, metrics = materialize_with_metrics(
            _group_links_by_node(links, len(levels)),
            left=F.count("*"),
            bridged=F.count_if("bridged"),
        )
        total = total or metrics["left"] + metrics["bridged"]
        levels.append(
            (
                grouped.filter("bridged").select("node", "start", "steps"),
                metrics["bridged"],
            )
        )
        links = grouped.selectExpr(
            "coalesce(next, node) AS node",
            "if(steps IS NULL, node, start) AS start",
            "coalesce(steps, 0) + coalesce(more, 0) AS steps",
        )
        # Pointer jumping takes at most ``bit_length`` iterations, which is cheap with few edges.
        is_small = metrics["left"] * metrics["left"].bit_length() <= 4 * total
        if is_small or metrics["bridged"] < _LEAST_BRIDGED * (
            metrics["left"] + metrics["bridged"]
        ):
            break
    resolved = _resolve_by_pointer_jumping(links)
    for contracted, count in reversed(levels):
        candidates = apply_bloom_filter(
            resolved, contracted.selectExpr("start AS node"), "node", count
        )
        ancestors = candidates.toDF("start", "further", "more")
        restored = contracted.join(ancestors, "start", "left").selectExpr(
            "node",
            "coalesce(further, start) AS start",
            "steps + coalesce(more, 0) AS steps",
        )
        resolved = resolved.union(materialize(restored))
    return resolved


def _group_links_by_node(links: DataFrame, seed: int) -> DataFrame:
    """Group edges by their lower-hash endpoint. A node assigned both its edges is ``bridged``.

    ``start`` and ``steps`` describe the incoming edge, ``next`` and ``more`` the outgoing edge.
    """
    start_has_lower_hash = F.xxhash64(F.lit(seed), "start") < F.xxhash64(
        F.lit(seed), "node"
    )
    endpoint = F.coalesce(F.when(start_has_lower_hash, F.col("start")), "node")
    is_incoming = F.col("node") == F.col("end")
    return (
        links.withColumn("end", endpoint)
        .repartition("end")
        .groupBy("end")
        .agg(
            *(F.max(F.when(is_incoming, F.col(name))) for name in ("start", "steps")),
            *(F.max(F.when(~is_incoming, F.col(name))) for name in ("node", "steps")),
            F.count("*") == 2,
        )
        .toDF("node", "start", "steps", "next", "more", "bridged")
    )


def _resolve_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Resolve each node's ``start`` to the head of its chain, doubling the jump each iteration.

    Resolved nodes are not rewritten, so the extra iterations for a few long chains only write the
    nodes of those chains.
    """
    pending = links.select("node", "start", "steps", F.lit(True).alias("open"))
    lookup, resolved_dfs = pending, []
    while True:
        ancestors = lookup.toDF("via", "further", "more", "still_open")
        # Exclude resolved nodes to avoid skew: all nodes of a chain end up with the same join key.
        updated = pending.join(
            ancestors, F.col("start") == F.col("via"), "left"
        ).select(
            "node",
            F.coalesce("further", "start").alias("start"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("still_open", F.lit(False)).alias("open"),
        )
        updated, metrics = materialize_with_metrics(updated, open=F.count_if("open"))
        resolved_dfs.append(updated.filter(~F.col("open")))
        resolved = reduce(DataFrame.union, resolved_dfs)
        pending = updated.filter("open")
        if not metrics["open"]:
            return resolved.drop("open")
        lookup_keys = pending.select(F.col("start").alias("node"))
        lookup = pending.union(
            apply_bloom_filter(resolved, lookup_keys, "node", metrics["open"])
        )


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its component's minimum node, ``least``, omitting that node.

    ``links`` has the endpoints ``a`` and ``b``. This is the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): edges are rewired to ever lower
    nodes until each component is a star. A chain of n nodes takes O(log n) iterations.
    """
    symmetric_edges = F.expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    edges_to_min = F.expr(
        "inline(array(struct(a, least AS b), struct(b AS a, least AS b)))"
    )
    links = materialize(links.select("a", "b").filter("a != b"))
    while True:
        # Aggregate minima and join them back, so no task collects all edges of a high-degree node.
        nodes, metrics = materialize_with_metrics(
            links.select(symmetric_edges)
            .groupBy("a")
            .agg(F.expr("min(b) least"), F.expr("max(b) most")),
            unsettled=F.count_if(F.expr("least < a AND least != most")),
        )
        if not metrics["unsettled"]:
            return nodes.filter("least < a").selectExpr("a AS node", "least")
        # Connect each node's larger neighbours, then its smaller ones, to its neighbourhood minimum.
        large_star = (
            links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .join(nodes, "a")
            .selectExpr("b AS a", "least(a, least) AS b")
        )
        min_neighbours = materialize(
            large_star.groupBy("a").agg(F.min("b").alias("least"))
        )
        small_star = large_star.join(min_neighbours, "a").select(edges_to_min)
        links = materialize(small_star.filter("a != b").distinct())
