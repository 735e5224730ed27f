"""Find the best root-to-leaf paths of reply trees using iterative self-joins in Spark expressions.

Each self-join doubles the distance spanned by a message's ancestor pointer (pointer jumping), so
depth d takes log2(d) joins. The joins carry only ids and score sums. Branches are ranked before
they are expanded into messages, so the work stays near linear even when thousands of leaves share
a long path prefix.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.corpus import text_or_empty
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.keys import number_rows_in_order
from starcast.operators.reshape import union_all
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.operators.sizing import broadcast_if_small, materialize_if_large

# Larger trees are distributed across many tasks, and only their selected messages are shuffled.
LARGE_TREE_ROWS = 1000

_MESSAGE_KEY = ["tree", "message_id"]


class ReplyTrees(NamedTuple):
    """The tree structure (`outline`) and message bodies (`texts`), linked by a `content` hash.

    Both constructors treat a null role or text as empty, treat a null `conv_id` as a regular
    conversation, and ignore other columns.
    """

    outline: DataFrame
    texts: DataFrame

    @classmethod
    def of_replies(cls, messages: DataFrame) -> "ReplyTrees":
        """Build trees from rows of `conv_id`, `message_id`, `parent_id`, `role`, `text`, `score`.

        A null or NaN score becomes 0, and messages without an id are dropped. Rows with the same id
        are deduplicated by keeping the maximum by score, parent and content hash.
        """
        texts = _with_content_hash(messages, "message_id", "parent_id", "score")
        score = F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        )
        outline = (
            texts.filter("message_id IS NOT NULL")
            .groupBy(_MESSAGE_KEY)
            .agg(
                F.max(F.struct(score.alias("score"), "parent_id", "content")).alias(
                    "message"
                )
            )
        )
        return cls(outline.select(*_MESSAGE_KEY, "message.*"), texts)

    @classmethod
    def of_turns(cls, turns: DataFrame) -> "ReplyTrees":
        """Build linear trees from rows of `conv_id`, `turn`, `role` and `text`.

        Each row replies to the previous one, ordered by turn with nulls last, then by role and
        text. Every row becomes a message, including duplicates.
        """
        texts = _with_content_hash(turns, "turn").withColumn(
            "slot", F.struct("tree", "turn")
        )
        tied_turns = materialize(
            texts.groupBy("slot").count().filter("count > 1"), "tied-turns"
        )
        sortable_turns = lookup_join(
            texts, Lookup(tied_turns, "slot", "left"), stored=True
        ).selectExpr(
            "tree",
            "turn",
            "content",
            "if(count > 1, (role, text), NULL) AS tie_breaker",
        )
        outline = _assign_message_ids(
            sortable_turns, _find_large_trees(texts)
        ).selectExpr(
            *_MESSAGE_KEY, "message_id - 1 AS parent_id", "0D AS score", "content"
        )
        return cls(outline, texts)


def best_branches(trees: ReplyTrees, num_branches: int = 1) -> DataFrame:
    """Return one row per message on each of a conversation's top `num_branches` branches.

    The columns are `conv_id`, `branch` (one-based rank), `leaf_id`, `branch_score` (the sum along
    the path), `turn` (0 at the root), `role` and `text`. Ties go to the longer branch, then to the
    smaller leaf id. A message whose parent is null or missing is a root, and one whose ancestors
    form a cycle is excluded. Empty input yields empty output.
    """
    small_branches, large_branches = best_branches_by_tree_size(trees, num_branches)
    return (
        small_branches
        if large_branches is None
        else small_branches.unionByName(large_branches)
    )


def best_branches_by_tree_size(
    trees: ReplyTrees, num_branches: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Return `best_branches` for small trees (partitioned by tree) and large trees (or None)."""
    with scratch_scope() as persist:
        outline = materialize(trees.outline, "outline")
        levels = _build_ancestor_levels(
            materialize(_build_parent_links(outline), "links")
        )
        content_lookup = Lookup(outline.select(*_MESSAGE_KEY, "content"), _MESSAGE_KEY)
        paths = lookup_join(
            _expand_leaf_paths(_rank_leaves(levels, num_branches), levels),
            content_lookup,
        )
        position = F.struct("branch", "leaf_id", "branch_score", "turn").alias("place")
        paths = persist(paths.select("tree", "content", position), "paths")
    texts = trees.texts.select(
        "tree", "content", F.struct("role", "text").alias("said")
    )
    large_trees = _find_large_trees(trees.texts)
    if large_trees is None:
        return _attach_message_content(texts, paths), None
    (texts, large_texts), (paths, large_paths) = _split_by_tree_size(
        texts, large_trees
    ), _split_by_tree_size(paths, large_trees)
    selected_paths = materialize_if_large(large_paths)
    join_keys = ["tree", "content"]
    selected_texts = lookup_join(
        large_texts, Lookup(selected_paths, join_keys, "left_semi"), stored=True
    ).distinct()
    joined = lookup_join(
        selected_paths,
        Lookup(materialize(selected_texts, "chosen-texts"), join_keys),
        stored=True,
    )
    return _attach_message_content(texts, paths), joined.select(
        "tree.conv_id", "place.*", "said.*"
    )


def _attach_message_content(texts: DataFrame, paths: DataFrame) -> DataFrame:
    # A single shuffle both matches the texts to path positions and partitions them by conversation.
    return (
        union_all([texts, paths])
        .select("tree.conv_id", "content", "said", "place")
        .repartition("conv_id")
        .groupBy("conv_id", "content")
        .agg(
            F.any_value("said", True).alias("said"),
            F.collect_list("place").alias("places"),
        )
        .select("conv_id", F.inline("places"), "said.*")
    )


def _with_content_hash(df: DataFrame, *extra_cols: str) -> DataFrame:
    # Wrap the conversation id in a struct to make the join key null-safe.
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    normalised = df.select(F.struct("conv_id").alias("tree"), *text_cols, *extra_cols)
    return normalised.withColumn("content", F.xxhash64("role", "text"))


def _find_large_trees(texts: DataFrame) -> DataFrame | None:
    sizes = texts.groupBy("tree").count()
    large_trees = materialize(
        sizes.filter(F.col("count") > LARGE_TREE_ROWS), "large-trees"
    )
    return None if large_trees.isEmpty() else large_trees


def _split_by_tree_size(df: DataFrame, large_trees: DataFrame) -> list[DataFrame]:
    """Split `df` into the rows of small trees and the rows of `large_trees`."""
    lookups = (Lookup(large_trees, "tree", how) for how in ("left_anti", "left_semi"))
    return [lookup_join(df, lookup, stored=True) for lookup in lookups]


def _assign_message_ids(turns: DataFrame, large_trees: DataFrame | None) -> DataFrame:
    """Add a one-based `message_id` within each tree. Large trees use a range-partitioned sort."""
    window = Window.partitionBy("tree").orderBy(F.asc_nulls_last("turn"), "tie_breaker")
    if large_trees is None:
        return turns.withColumn("message_id", F.row_number().over(window))
    small_tree_turns, large_tree_turns = _split_by_tree_size(turns, large_trees)
    ranked = number_rows_in_order(
        large_tree_turns, ["tree", "turn", "tie_breaker"], "rank"
    )
    first_ranks = materialize_if_large(
        ranked.groupBy("tree").agg(F.min("rank").alias("first_rank"))
    )
    numbered = lookup_join(ranked, Lookup(first_ranks, "tree"), stored=True).selectExpr(
        *turns.columns, "int(rank - first_rank + 1) AS message_id"
    )
    return _assign_message_ids(small_tree_turns, None).unionByName(numbered)


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """Return each message's parent as `ancestor` (null for a root), with an `is_leaf` flag."""
    parents = messages.selectExpr(
        "tree", "message_id AS parent_id", "message_id AS ancestor"
    )
    children = messages.select(*_MESSAGE_KEY, "parent_id", "score")
    non_leaves = messages.selectExpr(
        "tree", "parent_id AS message_id", "true AS answered"
    ).distinct()
    return (
        lookup_join(
            children, Lookup(parents, ["tree", "parent_id"], "left"), stored=True
        )
        .join(broadcast_if_small(non_leaves), _MESSAGE_KEY, "left")
        .selectExpr(
            *_MESSAGE_KEY,
            "answered IS NULL AS is_leaf",
            "ancestor",
            "score",
            "1L AS length",
        )
    )


def _build_ancestor_levels(links: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables, one DataFrame per level.

    Level k holds the `ancestor` at distance 2**k, and the `score` and `length` of the path to it.
    Once a pointer passes the root, the ancestor is null and later levels omit the message.
    """
    levels = [links]
    num_pending = links.filter("ancestor IS NOT NULL").count()
    while num_pending:
        pointers = union_all(
            [*(prev.filter("ancestor IS NULL") for prev in levels[:-1]), levels[-1]]
        )
        ancestors = pointers.selectExpr(
            "tree", "message_id AS ancestor", "struct(ancestor, score, length) AS above"
        )
        pending = levels[-1].filter("ancestor IS NOT NULL")
        next_level = lookup_join(
            pending, Lookup(ancestors, ["tree", "ancestor"]), stored=True
        )
        next_level = next_level.selectExpr(
            *_MESSAGE_KEY,
            "is_leaf",
            "above.ancestor",
            "score + above.score AS score",
            "length + above.length AS length",
        )
        level, totals = materialize_with_totals(
            next_level, "level", F.count("ancestor").alias("open")
        )
        # Each join resolves at least the shallowest pending message below a root, so no progress
        # means that all remaining messages lead into cycles.
        if totals["open"] == num_pending:
            break
        levels.append(level)
        num_pending = totals["open"]
    return levels


def _rank_leaves(levels: list[DataFrame], num_branches: int) -> DataFrame:
    # The rank filter is pushed down, so each task shuffles only its local top branches per tree.
    leaves = union_all(level.filter("ancestor IS NULL AND is_leaf") for level in levels)
    window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "message_id"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(window))
    return ranked.filter(F.col("branch") <= num_branches).selectExpr(
        *_MESSAGE_KEY,
        "branch",
        "message_id AS leaf_id",
        "score AS branch_score",
        "length - 1 AS turn",
    )


def _expand_leaf_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its path to the root. Each distance is a unique sum of powers of 2."""
    paths = leaves
    for power, level in reversed(list(enumerate(levels[:-1]))):
        pointers = level.filter("ancestor IS NOT NULL").select(
            *_MESSAGE_KEY, "ancestor"
        )
        stack_expr = f"stack(2, message_id, turn, ancestor, turn - {2**power}) AS (message_id, turn)"
        paths = (
            lookup_join(paths, Lookup(pointers, _MESSAGE_KEY, "left"))
            .selectExpr("tree", "branch", "leaf_id", "branch_score", stack_expr)
            .filter("message_id IS NOT NULL")
        )
    return paths
