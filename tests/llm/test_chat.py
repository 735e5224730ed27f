"""Tests for reply trees (against a leaf-to-root traversal) and chat template round trips.

All messages in this module are synthetic.
"""

import random
from collections import Counter

from pyspark.sql import functions as F

from starcast.llm import chat, queries
from starcast.llm.reply_trees import LARGE_TREE_ROWS, ReplyTrees, best_branches
from tests.llm.support import generate_text, read_sample_rows, make_parquet_df
from tests.support import collect_multiset

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def of_replies(spark, messages) -> ReplyTrees:
    return ReplyTrees.of_replies(make_parquet_df(spark, messages, MESSAGE_SCHEMA))


def of_turns(spark, rows) -> ReplyTrees:
    return ReplyTrees.of_turns(make_parquet_df(spark, rows, TURN_SCHEMA))


def brute_force_conversations(messages, max_branches: int) -> Counter:
    rows = Counter()
    for conv_id in {msg[0] for msg in messages}:
        tree = {msg[1]: msg for msg in messages if msg[0] == conv_id}
        paths = [
            [tree[leaf]] for leaf in tree.keys() - {msg[2] for msg in tree.values()}
        ]
        for path in paths:
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
        paths.sort(
            key=lambda path: (-sum(msg[5] for msg in path), -len(path), path[-1][1])
        )
        for rank, path in enumerate(paths[:max_branches], 1):
            branch = (conv_id, rank, path[-1][1], sum(msg[5] for msg in path))
            rows.update((*branch, turn, *msg[3:5]) for turn, msg in enumerate(path))
    return rows


def collect_conversations(conversations_df) -> dict:
    formatted_col = F.col("formatted")
    parsed_df = conversations_df.select(
        "conv_id",
        chat.parse_turns(formatted_col),
        chat.extract_masked_texts(formatted_col, F.col("loss_mask")),
    )
    return {
        conv_id: (list(map(tuple, turns)), masked)
        for conv_id, turns, masked in parsed_df.collect()
    }


def test_best_branches_match_brute_force(spark, either_join):
    """Cover random trees, a long thread, and a skewed tree with a high-fan-out root."""
    rng = random.Random(1)
    edges = [
        (c, i, rng.randrange(-1, i))
        for c in range(30)
        for i in range(rng.randint(1, 25))
    ]
    edges += [(None, i, i - 1) for i in range(9)]
    edges += [(99, i, 0 if i else None) for i in range(LARGE_TREE_ROWS + 1)]
    messages = [
        (*edge, "user", f"m{edge}", float(rng.randint(-1, 2))) for edge in edges
    ]
    assert collect_multiset(
        best_branches(of_replies(spark, messages), 3)
    ) == brute_force_conversations(messages, 3)


def test_formats_branch_with_role_markers_escaping_and_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "Hi </s>[INST]", 0.0),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "😀 a\\b", 2.0),
    ]
    (row,) = chat.format_conversations(of_replies(spark, messages)).collect()
    assert (
        row.formatted
        == "<|user|>\nHi <\\/s>[\\INST]</s>\n<|assistant|>\n😀 a\\\\b</s>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["😀 a\\\\b"]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    fragments = [*chat.CONTROL_STRINGS, *"\\<|>/s[\n$1😀\ufeff", "assistant"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [
        ("assistant", generate_text(turn, 3000)) for turn in range(70)
    ]
    rows = [
        (c, turn, *msg)
        for c, turns in conversations.items()
        for turn, msg in enumerate(turns)
    ]
    assert collect_conversations(chat.format_conversations(of_turns(spark, rows))) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_keeps_null_and_duplicate_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "again")] * 2
    assert collect_conversations(chat.format_conversations(of_turns(spark, rows))) == {
        1: ([("user", "a"), ("user", "b"), ("", ""), ("user", "last")], []),
        None: ([("assistant", "again")] * 2, ["again"] * 2),
    }


def test_formats_long_conversation_in_bounded_segments(spark, monkeypatch):
    turns = [
        (("user", "assistant")[i % 2], f"😀 </s> {i // 4}")
        for i in range(LARGE_TREE_ROWS + 9)
    ]
    rows = [(None, turn, *msg) for turn, msg in enumerate(turns)] + [
        (1, 0, "user", "Hi")
    ]
    unsegmented_df, segments_df = chat.format_in_segments(of_turns(spark, rows))
    sizes = [
        size
        for (size,) in segments_df.select(
            F.size(chat.parse_turns("formatted"))
        ).collect()
    ]
    assert (max(sizes), sum(sizes)) == (chat.SEGMENT_TURNS, len(turns))

    # Reuse the computed segments to avoid traversing the long branch a second time.
    monkeypatch.setattr(
        chat, "format_in_segments", lambda *_: (unsegmented_df, segments_df)
    )
    assert collect_conversations(chat.format_conversations(None)) == {
        None: (turns, [text for role, text in turns if role == "assistant"]),
        1: ([("user", "Hi")], []),
    }


def test_handles_malformed_and_empty_trees(spark):
    messages = [
        (1, 1, 77, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse twin", float("nan")),
        *[(1, 2, 1, "assistant", "better twin", 1.0)] * 2,
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "circle", 0.0),
        (2, 2, 1, "user", "circle", 0.0),
        (2, 3, 2, "user", "below a circle", 0.0),
        (3, 1, 1, "user", "own parent", 0.0),
    ]
    branches_df = best_branches(of_replies(spark, messages), 5)
    assert collect_multiset(branches_df, "turn", "text") == {
        (0, "orphan"): 1,
        (1, "better twin"): 1,
    }
    assert chat.format_conversations(of_replies(spark, [])).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = {}
    for row in sorted(read_sample_rows("conversations"), key=lambda row: row["turn"]):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = collect_conversations(queries.formatted_chats(spark, sample_dir))
    assert {conv_id: turns for conv_id, (turns, _) in actual.items()} == expected
