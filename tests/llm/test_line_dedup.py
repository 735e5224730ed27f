"""Tests for sliding-window line deduplication against a sequential reference implementation."""

import random
from collections import Counter

from starcast.llm import queries
from starcast.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    make_edge_case_documents,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset


def brute_force_line_dedup(docs) -> dict[int, str]:
    seen_windows, texts_by_id = set(), {}
    for doc_id, text in sorted(docs):
        lines, duplicate_indices = text.split("\n"), set()
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        for indexed_window in zip(
            non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]
        ):
            line_indices, window = zip(*indexed_window)
            if window in seen_windows:
                duplicate_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen_windows.add(window)
        texts_by_id[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return texts_by_id


def test_merges_overlapping_windows_and_keeps_shorter_repeats(spark):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\ns\np\nq\nr"),
        (5, "b\nc\nd"),
    ]
    assert dict(
        collect_multiset(
            remove_repeated_lines(make_parquet_df(spark, docs)), "doc_id", "text"
        ).keys()
    ) == {
        1: "a\nb\nc\nd",
        2: "x\ny",
        3: "a\nb\nz\nc\nd",
        4: "p\nq\nr\ns",
        5: "",
    }


def test_matches_brute_force_on_skewed_random_data(spark, either_join):
    rng = random.Random(1)
    lines = [*"abcdefghijkl", "", " ", "a\t"]
    docs = [
        (
            i,
            "\n".join(
                rng.choices(lines, k=rng.randint(0, 9)) + ["1", "2", "3"] * (i % 3 == 0)
            ),
        )
        for i in range(1500)
    ]
    deduplicated_df = remove_repeated_lines(make_parquet_df(spark, docs))
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        brute_force_line_dedup(docs).items()
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    assert (
        {row.doc_id: row.text for row in rows}
        == brute_force_line_dedup(docs)
        != dict(docs)
    )
    assert all(
        row.n_lines - row.n_removed_lines == len(row.text.splitlines()) for row in rows
    )


def test_preserves_edge_case_rows(spark):
    long_text = dict(make_edge_case_documents())[9006]
    first_occurrences = [(None, "a\nb\nc"), (7, "d\ne\nf"), (7, "d\ne\nf")]
    docs_df = make_parquet_df(
        spark,
        [
            *make_edge_case_documents(),
            *first_occurrences,
            (1, "a\nb\nc"),
            (9999, f"{long_text}\nend"),
        ],
    )
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [*make_edge_case_documents(), *first_occurrences, (1, ""), (9999, "end")]
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert remove_repeated_lines(make_parquet_df(spark, [])).isEmpty()
