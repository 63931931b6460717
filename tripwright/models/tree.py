"""Inspection of a trained regression tree, whose size is bounded by depth, not by data volume."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.models.binning import bin_upper_bounds
from tripwright.models.trip_time import FEATURES
from tripwright.operators.hints import broadcast_if_small
from tripwright.scratch import new_scratch_dir, create_small_dataframe

# Feature names used in the extracted rules, in feature vector order.
RULE_FEATURE_NAMES = ("hour", "pick_lon", "pick_lat", "drop_lon", "drop_lat")


class _Node(NamedTuple):
    prediction: float
    trips: int
    left: int
    right: int
    feature: int
    threshold: float


def _leaf_paths(
    spark: SparkSession, model: PipelineModel
) -> Iterator[list[tuple[_Node, bool]]]:
    """Yield each root-to-leaf path, from left to right, as a list of ``(node, went_left)``."""
    tree = model.stages[-1]
    if not isinstance(tree, DecisionTreeRegressionModel):
        return
    # Spark exposes a tree's nodes only through the saved model, as a Parquet table. A node's first
    # impurity statistic is its total weight.
    model_dir = new_scratch_dir(spark, "tree")
    tree.write().save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").select(
        "id",
        "prediction",
        F.get("impurityStats", 0).cast("long"),
        "leftChild",
        "rightChild",
        "split.featureIndex",
        F.get("split.leftCategoriesOrThreshold", 0),
    )
    ids, *fields = (column.to_pylist() for column in nodes_df.toArrow().columns)
    nodes = dict(zip(ids, map(_Node, *fields)))

    def traverse(node: _Node, ancestors: list) -> Iterator[list]:
        if node.left < 0:
            yield [*ancestors, (node, False)]
        else:
            yield from traverse(nodes[node.left], [*ancestors, (node, True)])
            yield from traverse(nodes[node.right], [*ancestors, (node, False)])

    yield from traverse(nodes[0], [])


def extract_tree_rules(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one rule per leaf: ``low < value <= high`` for each feature. Null means unbounded."""
    bound_columns = [
        f"{name}_{side}" for name in RULE_FEATURE_NAMES for side in ("low", "high")
    ]
    paths = list(_leaf_paths(spark, model))
    upper_bounds = bin_upper_bounds(model.stages[0]) if paths else {}

    def decode_threshold(node: _Node) -> float:
        """Convert a split threshold from bin indices back to the original feature scale."""
        name = FEATURES[node.feature]
        return (
            upper_bounds[name][int(node.threshold)]
            if name in upper_bounds
            else node.threshold
        )

    rules = []
    for leaf_no, (*splits, (leaf, _)) in enumerate(paths, start=1):
        # A deeper split always narrows the range, so it can overwrite the earlier bound.
        bounds = {
            f"{RULE_FEATURE_NAMES[node.feature]}_{'high' if went_left else 'low'}": decode_threshold(
                node
            )
            for node, went_left in splits
        }
        rules.append(
            (leaf_no, *map(bounds.get, bound_columns), leaf.trips, leaf.prediction)
        )
    bounds_ddl = ", ".join(f"{name} double" for name in bound_columns)
    return create_small_dataframe(
        spark, rules, f"leaf_no int, {bounds_ddl}, trips long, predicted_minutes double"
    )


def score_at_depths(
    model: PipelineModel, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add a ``depth_<d>`` column per depth, with the prediction of the tree truncated there.

    Trees are grown level by level, so truncating is equivalent to training with a lower max depth.
    """
    spark = df.sparkSession
    lookup_rows = [
        (
            float(leaf_index),
            *(path[min(depth, len(path) - 1)][0].prediction for depth in depths),
        )
        for leaf_index, path in enumerate(_leaf_paths(spark, model))
    ]
    schema = ", ".join(["leaf double", *(f"depth_{depth} double" for depth in depths)])
    lookup_df = broadcast_if_small(
        create_small_dataframe(spark, lookup_rows, schema), len(lookup_rows)
    )
    if not lookup_rows:
        return (
            df.limit(0)
            .withColumn("leaf", F.lit(0.0))
            .join(lookup_df, "leaf")
            .drop("leaf")
        )
    *feature_stages, tree = model.stages
    scored = PipelineModel([*feature_stages, tree.copy().setLeafCol("leaf")]).transform(
        df
    )
    return scored.select(*df.columns, "leaf").join(lookup_df, "leaf").drop("leaf")
