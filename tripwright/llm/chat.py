"""Convert reply trees into formatted conversations with a loss mask."""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.batches import sanitise_text
from tripwright.scratch import keeps_only_result, materialize, materialize_with_metrics

TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "</s>"
# Control strings from other common templates, which a tokenizer may also treat as special tokens.
RESERVED_TOKENS = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Control strings inside a role or text are escaped with a backslash after their first character,
    even if they already have backslashes there. This prevents turn injection and is lossless:
    removing one backslash restores the original text.
    """

    turn_start: str = TURN_START
    text_start: str = TEXT_START
    turn_end: str = TURN_END
    reserved: tuple[str, ...] = RESERVED_TOKENS

    def __post_init__(self):
        markers = (self.turn_start, self.text_start, self.turn_end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError("a control string needs two characters, and no backslash")
        has_prefix_overlap = any(
            a.startswith(b) for a, b in itertools.permutations(markers, 2)
        )
        if has_prefix_overlap or any(a[0] in b[1:] for a in markers for b in markers):
            raise ValueError("markers must not be able to overlap each other")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(r"\\*"), r"$0\\")

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Return the role and text of each turn."""
        turns = formatted.split(self.turn_start)[1:]
        parts = (
            turn.removesuffix(self.turn_end).partition(self.text_start)
            for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in parts]

    def _openings(self, lookahead_prefix: str, taken: str = "") -> str:
        controls = (self.turn_start, self.text_start, self.turn_end, *self.reserved)
        parts = (
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        )
        return "|".join(
            f"{first}{taken}(?={lookahead_prefix}{rest})" for first, rest in parts
        )

    @functools.cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(self._openings(r"\\*", taken=r"\\"))


def turns_to_message_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    Each row's parent is the previous row, ordered by ``turn`` (nulls last), role and text, so
    duplicate rows and turn numbers are preserved. Rows with a null ``conv_id`` form one
    conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return turns.withColumn("number", F.row_number().over(turn_window)).selectExpr(
        "conv_id",
        "number AS message_id",
        "nullif(number - 1, 0) AS parent_id",
        "role",
        "text",
        "0d AS score",
    )


@keeps_only_result
def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, or all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by mean score, with ties going to the lower leaf id.
    The result has ``conv_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, the ``formatted``
    text, and ``loss_spans``: the code point offsets of each ``loss_role`` text within it.

    A null role or text is treated as empty. Null and NaN scores are ignored, and unscored paths
    rank last. A message whose parent is null or missing is a root. Messages are deduplicated by id,
    keeping the first by parent, role and text. Messages with a null id, or in or below a cycle, are
    dropped. Empty input returns no rows.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    text_cols = (sanitise_text(name).alias(name) for name in ("role", "text"))
    content = F.struct("parent_id", *text_cols, score.alias("score"))
    nodes = materialize(
        messages.filter(F.col("message_id").isNotNull())
        # Wrap conv_id in a struct to make the join key null-safe.
        .groupBy(F.struct("conv_id").alias("tree"), F.col("message_id").alias("node"))
        .agg(F.min(content).alias("content"))
        .select("tree", "node", "content.*")
    )
    path_nodes = _find_ancestor_paths(nodes)
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc_nulls_last("branch_score"), "leaf"
    )
    ranked_branches = (
        path_nodes.join(nodes.select("tree", "node", "score"), ["tree", "node"])
        .groupBy("tree", "leaf")
        .agg(
            F.round(F.avg("score"), 9).alias("branch_score"),
            F.bool_or("is_root").alias("rooted"),
        )
        .filter("rooted")
        .withColumn("branch_rank", F.row_number().over(rank_window))
    )
    if branches is not None:
        ranked_branches = ranked_branches.filter(F.col("branch_rank") <= branches)
    turns = path_nodes.join(materialize(ranked_branches), ["tree", "leaf"]).join(
        nodes, ["tree", "node"]
    )
    return _format_branches(turns, template, loss_role)


def parse_conversation(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return a conversation's ``turns`` and the unescaped ``loss_text`` covered by its loss mask."""
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    result_type = pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()})

    def parse_batch(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
            loss_texts = (
                template.unescape(text[span["start"] : span["stop"]]) for span in spans
            )
            rows.append(
                {"turns": template.parse(text), "loss_text": "".join(loss_texts)}
            )
        return pa.array(rows, result_type)

    schema = "turns array<struct<role string, text string>>, loss_text string"
    return F.arrow_udf(parse_batch, schema)(formatted, loss_spans)


def _find_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` from each ``leaf`` up to its root, with ``distance`` and ``is_root``.

    In each intermediate row, ``node`` is the ancestor ``distance`` levels above ``origin``. Each
    self-join doubles the maximum distance (pointer jumping), so a path of n messages takes log n
    joins, on ids only.
    """
    ids = nodes.select("tree", "node", "parent_id")
    edges = materialize(
        ids.join(
            ids.selectExpr("tree", "node AS parent_id"), ["tree", "parent_id"], "semi"
        )
    )
    parents = edges.selectExpr("tree", "parent_id AS node").distinct()
    leaves = ids.select("tree", "node").join(parents, ["tree", "node"], "anti")
    ancestors = edges.join(
        parents.withColumn("inner", F.lit(True)), ["tree", "node"], "left"
    ).selectExpr(
        "tree", "node origin", "parent_id node", "1L distance", "inner IS NULL is_leaf"
    )
    # A tree's edge count bounds its depth; any longer path must contain a cycle.
    max_depth = edges.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    stride, has_more = 1, True
    while has_more and stride < max_depth:
        jumps = ancestors.filter(F.col("distance") == stride).selectExpr(
            "tree", "origin AS node", "node AS above"
        )
        new_ancestors = ancestors.join(jumps, ["tree", "node"]).selectExpr(
            "tree",
            "origin",
            "above AS node",
            f"distance + {stride} AS distance",
            "is_leaf",
        )
        stride *= 2
        ancestors, metrics = materialize_with_metrics(
            ancestors.filter("is_leaf").unionByName(new_ancestors),
            far=F.count_if(F.col("distance") == stride),
        )
        has_more = metrics["far"] > 0
    path_nodes = ancestors.filter("is_leaf").selectExpr(
        "tree", "origin AS leaf", "node", "distance"
    )
    path_nodes = path_nodes.union(
        leaves.selectExpr("tree", "node AS leaf", "node", "0L")
    )
    joined = path_nodes.join(edges, ["tree", "node"], "left")
    return materialize(
        joined.withColumn("is_root", F.isnull("parent_id")).drop("parent_id")
    )


def _format_branches(
    turns: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    rendered = turns.withColumn("head", header).withColumn(
        "turn",
        F.concat("head", template.escape(F.col("text")), F.lit(template.turn_end)),
    )
    path_window = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance"))
    span = F.struct(
        (F.col("end") - F.length("turn") + F.length("head")).alias("start"),
        (F.col("end") - len(template.turn_end)).alias("stop"),
    )
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span)))
    ordered_turns = F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"]
    return (
        rendered.withColumn("end", F.sum(F.length("turn")).over(path_window))
        .groupBy("tree", "leaf", "branch_rank", "branch_score")
        .agg(
            F.array_join(ordered_turns, "").alias("formatted"),
            spans.alias("loss_spans"),
        )
        .withColumnsRenamed({"leaf": "leaf_id"})
        .select(
            "tree.conv_id",
            "leaf_id",
            "branch_rank",
            "branch_score",
            "formatted",
            "loss_spans",
        )
    )
