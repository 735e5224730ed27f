"""Format conversations as training text with a loss mask, using only Spark expressions.

Each turn is rendered as `<|role|>`, a newline, its text, `</s>` and a newline. Roles and texts are
escaped by doubling backslashes and inserting a backslash after the first character of each control
string, so content cannot be mistaken for a marker and round-trips losslessly.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.expressions import let
from starcast.llm.reply_trees import ReplyTrees, best_branches_by_tree_size
from starcast.operators.scratch import materialize
from starcast.operators.sizing import broadcast_if_small

TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 256

_BRANCH_COLUMNS = ["conv_id", "branch", "leaf_id", "branch_score"]

_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"
# Markers used by this template, plus those recognised by other common templates and tokenizers.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def format_conversations(trees: ReplyTrees, branches: int = 1) -> DataFrame:
    """Format the top `branches` branches of each reply tree, as ranked by `best_branches`.

    Returns one row per branch with `conv_id`, `branch`, `leaf_id`, `branch_score`, the `formatted`
    text and its `loss_mask`: the `start` and `end` code point offsets of each assistant text. Turns
    with empty text are retained. See `reply_trees` for the handling of nulls, ties, duplicate rows
    and extra columns.
    """
    unsegmented, segments = format_in_segments(trees, branches)
    if segments is None:
        return unsegmented
    merged = segments.groupBy(_BRANCH_COLUMNS).agg(
        concat_segments("formatted"),
        F.sort_array(F.flatten(F.collect_list("loss_mask"))).alias("loss_mask"),
    )
    return unsegmented.unionByName(merged)


def format_in_segments(
    trees: ReplyTrees, branches: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Format branches like `format_conversations`, but split those of large trees into segments.

    Returns the complete branches of small trees and the segments of large trees (None if there are
    none). Each numbered `segment` has at most `SEGMENT_TURNS` turns. Its `offset` and loss mask are
    relative to the start of the branch. No single task holds the full text of a large tree.
    """
    small_tree_turns, large_tree_turns = best_branches_by_tree_size(trees, branches)
    unsegmented = _format_messages(small_tree_turns, _BRANCH_COLUMNS)
    if large_tree_turns is None:
        return unsegmented, None
    turns = large_tree_turns.withColumn("segment", F.expr(f"turn div {SEGMENT_TURNS}"))
    segments = materialize(
        _format_messages(turns, [*_BRANCH_COLUMNS, "segment"]), "segments"
    )
    segments = segments.withColumn("piece", F.struct("conv_id", "branch", "segment"))
    window = Window.partitionBy("piece.conv_id", "piece.branch").orderBy(
        "piece.segment"
    )
    sizes = segments.select("piece", F.length("formatted").alias("chars"))
    offsets = sizes.select(
        "piece", (F.sum("chars").over(window) - F.col("chars")).alias("offset")
    )
    mask = "transform(loss_mask, s -> struct(s.start + offset AS start, s.end + offset AS end))"
    with_offsets = segments.join(
        broadcast_if_small(materialize(offsets, "offsets")), "piece"
    )
    return unsegmented, with_offsets.withColumn("loss_mask", F.expr(mask)).drop("piece")


def concat_segments(name: str) -> Column:
    """Return an aggregate expression that concatenates a text column in `segment` order."""
    segments = F.sort_array(F.collect_list(F.struct("segment", name)))
    return F.array_join(segments[name], "").alias(name)


def _format_messages(messages: DataFrame, group_cols: list[str]) -> DataFrame:
    window = (
        Window.partitionBy(group_cols)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_turn = F.concat(
        F.lit(_ROLE_START),
        escape(F.col("role")),
        F.lit(_ROLE_END),
        "content",
        F.lit(_TURN_END),
    )
    end = F.sum(F.length("written")).over(window) - len(_TURN_END)
    span = F.struct((F.col("end") - F.length("content")).alias("start"), "end")
    turns = F.sort_array(F.collect_list(F.struct("turn", "written")))
    mask = F.sort_array(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span)))
    return (
        messages.withColumn("content", escape(F.col("text")))
        .withColumn("written", rendered_turn)
        .withColumn("end", end)
        .groupBy(group_cols)
        .agg(
            F.array_join(turns["written"], "").alias("formatted"),
            mask.alias("loss_mask"),
        )
    )


def escape(text: Column) -> Column:
    control_pattern = "|".join(map(_quote_regex, CONTROL_STRINGS))
    backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(backslashes_escaped, f"(?={control_pattern})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original `role` and `text` of each turn."""
    pattern = f"(?s){_quote_regex(_ROLE_START)}(.*?){_quote_regex(_ROLE_END)}(.*?){_quote_regex(_TURN_END)}"
    return F.zip_with(
        F.regexp_extract_all(formatted, F.lit(pattern), 1),
        F.regexp_extract_all(formatted, F.lit(pattern), 2),
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(code_points: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start = 4 * span["start"] + 1
            length = 4 * (span["end"] - span["start"])
            span_bytes = F.substring(code_points, start.cast("int"), length.cast("int"))
            return unescape(
                F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return F.transform(loss_mask, decode_span)

    # UTF-32 uses four bytes per code point, so spans can be sliced without scanning from the start.
    return let(F.encode(formatted, "UTF-32"), extract_spans)


def _quote_regex(literal: str) -> str:
    return f"\\Q{literal}\\E"
