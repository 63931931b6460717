"""Skew handling for targets with identical coordinates, such as the cars at a taxi stand.

Joining each of them to every query would be quadratic, so a colocated group is joined as a single
representative row. Running aggregates over the group's timeline then give the number of members in
a query's time window and the members with the lowest ids.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.hints import broadcast_if_small
from tripwright.operators.ordered import top_per_group
from tripwright.operators.tiles import ProximityBounds
from tripwright.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class ColocatedGroups:
    """Large groups of targets that share a location and a time bucket.

    ``heads`` has one representative row per group. ``members`` has all the grouped targets, with
    their representative's id in the ``head`` column.
    """

    reach: ProximityBounds
    heads: DataFrame
    members: DataFrame

    @classmethod
    def split(
        cls, targets: DataFrame, reach: ProximityBounds, threshold: int
    ) -> tuple[ColocatedGroups | None, DataFrame]:
        """Return the colocated groups (``None`` if there are none) and the ungrouped targets.

        A group is more than ``threshold`` targets with the same location and time bucket.
        """
        group_keys = [*reach.metres, "since"]
        bucketed = targets.withColumn(
            "since", F.col("at") - F.pmod("at", F.lit(reach.span))
        )
        hot_keys = (
            bucketed.groupBy(*group_keys).count().filter(F.col("count") > threshold)
        )
        group_ids, group_count = materialize_with_count(
            hot_keys.select(*group_keys, F.xxhash64(*group_keys).alias("head"))
        )
        if not group_count:
            return None, targets
        labelled = materialize(
            bucketed.join(
                broadcast_if_small(group_ids, group_count), group_keys, "left"
            )
        )
        representatives = group_ids.selectExpr(
            "head AS id", "since AS at", *reach.metres
        )
        groups = cls(reach, representatives, labelled.filter("head IS NOT NULL"))
        return groups, labelled.filter("head IS NULL").select(*targets.columns)

    def reach_to_heads(self, reach: ProximityBounds) -> ProximityBounds:
        """Extend the lookback of ``reach`` to cover every overlapping group's representative."""
        return replace(reach, before=reach.before + reach.span - 1)

    def open(self, pairs: DataFrame, lowest: int) -> DataFrame:
        """Expand each query-group pair into at most ``lowest`` members in range, lowest id first.

        The first member's ``neighbours`` holds the total number of members in range.
        """
        # A query window is as long as a time bucket, so it covers either a prefix or a suffix of
        # the group's timeline. Negating the timestamps turns the suffix case into a prefix lookup.
        window_start = F.col("at") - self.reach.before
        window_end = F.col("at") + self.reach.after
        covers_prefix = F.col("other_at") >= window_start
        probes = materialize(
            pairs.select(
                "id",
                "at",
                "distance_m",
                *(F.col(f"other_{point}").alias(point) for point in self.reach.metres),
                F.col("other_at").alias("since"),
                F.when(covers_prefix, 1).otherwise(-1).alias("direction"),
                F.when(covers_prefix, window_end)
                .otherwise(-window_start)
                .alias("up_to"),
            )
        )
        join_keys = [*self.reach.metres, "since", "direction", "up_to"]
        prefix_aggregates = materialize(
            self._look_up(probes.select(*join_keys).distinct(), lowest)
        )
        return (
            probes.join(prefix_aggregates, join_keys)
            .selectExpr("*", "posexplode(lowest) AS (rank, member)")
            .selectExpr(
                "id",
                "at",
                "distance_m",
                "member.id AS other_id",
                "member.at AS other_at",
                "if(rank = 0, rows, 0) AS neighbours",
            )
        )

    def _look_up(self, probes: DataFrame, lowest: int) -> DataFrame:
        """Add the member count (``rows``) and lowest-id members (``lowest``) up to each probe."""
        group_keys = [*self.reach.metres, "since"]
        counts = self.members.groupBy(*group_keys, "at").agg(F.count("*").alias("rows"))
        candidates = top_per_group(
            self.members, [*group_keys, "at"], ["id"], lowest, "rank"
        ).select(*group_keys, "at", F.struct("id", "at").alias("member"))
        timeline = (
            counts.unionByName(candidates, allowMissingColumns=True)
            .withColumn("direction", F.explode(F.lit([1, -1])))
            .withColumn("up_to", F.col("at") * F.col("direction"))
            .unionByName(probes, allowMissingColumns=True)
            .withColumn("is_probe", F.isnull("at"))
        )
        preceding_rows = (
            Window.partitionBy(*group_keys, "direction")
            .orderBy("up_to", "is_probe")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # The k-th lowest is the running minimum of greatest(member, preceding (k-1)-th lowest).
        rank_columns = [f"lowest_{n}" for n in range(lowest)]
        candidate = member = F.col("member")
        for rank_column in rank_columns:
            timeline = timeline.withColumn(
                rank_column, F.min(candidate).over(preceding_rows)
            )
            candidate = F.when(
                member.isNotNull() & F.isnotnull(rank_column),
                F.greatest(member, rank_column),
            )
        return (
            timeline.withColumn("rows", F.sum("rows").over(preceding_rows))
            .filter("is_probe")
            .select(
                *probes.columns,
                "rows",
                F.array_compact(F.array(*rank_columns)).alias("lowest"),
            )
        )
