"""Tests comparing spaced-seed search with a brute-force check of all window pairs."""

import re
from collections import Counter
from itertools import combinations

import pytest

from starcast.llm import queries
from starcast.llm.decontamination import SpacedSeeds, decontaminate, find_contamination
from tests.llm.support import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (1, generate_text("a", 13)),
    (2, generate_text("b", 40)),
    (3, generate_text("c", 8)),
    (4, generate_text("d", 4)),
]


def brute_force_matches(text: str, items) -> tuple[int, tuple]:
    words = re.findall(r"\w+", text.lower())
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", item_text.lower())
        for offset in range(-len(item_words), len(words)):
            positions = [
                i
                for i, word in enumerate(words)
                if [word] == item_words[i - offset :][:1]
            ]
            positions = [i for i in positions if i >= offset]
            for start in positions:
                window = [i for i in positions if start <= i < start + 13]
                if len(window) >= min(11, len(item_words)):
                    matched_positions.update(window)
                    item_ids.add(item_id)
    return len(matched_positions), tuple(sorted(item_ids))


def test_overlaps_match_brute_force(spark, either_join):
    short_text = BENCHMARK_ITEMS[0][1]
    long_text = BENCHMARK_ITEMS[1][1]
    passages = [
        replace_words(short_text, positions)
        for k in (0, 2)
        for positions in combinations(range(13), k)
    ]
    num_within_tolerance = len(passages)
    passages += [
        replace_words(short_text, positions)
        for positions in list(combinations(range(13), 3))[::9]
    ]
    passages += [replace_words(long_text, range(0, 40, step)) for step in range(2, 9)]
    passages += [" ".join(long_text.split()[5 : 5 + length]) for length in range(8, 15)]
    passages += [
        long_text.upper().replace(" ", ",\n"),
        f"{long_text} {short_text} {long_text}",
        BENCHMARK_ITEMS[2][1],
    ]
    passages += [replace_words(BENCHMARK_ITEMS[2][1], [4]), BENCHMARK_ITEMS[3][1]]
    docs = [
        (i, f"{generate_text(i, i % 3 * 5)} {passage} {generate_text(-i, i % 2 * 9)}")
        for i, passage in enumerate(passages)
    ]

    results = find_contamination(
        make_parquet_df(spark, docs),
        make_parquet_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    ).collect()
    assert {
        row.doc_id: (row.matched_words, tuple(row.item_ids)) for row in results
    } == {doc_id: brute_force_matches(text, BENCHMARK_ITEMS) for doc_id, text in docs}
    assert all(row.contaminated for row in results if row.doc_id < num_within_tolerance)
    assert not all(row.contaminated for row in results)


def test_reports_all_items_sharing_a_passage(spark):
    duplicate_text = generate_text("twin", 20)
    shared_passage = generate_text("shared", 60)
    items = [
        (1, duplicate_text),
        (2, duplicate_text),
        *((i, f"{generate_text(i, 9)} {shared_passage}") for i in (3, 4, 5)),
    ]
    excerpt = " ".join(shared_passage.split()[20:35])
    docs_df = make_parquet_df(
        spark, enumerate([duplicate_text, excerpt, f"{duplicate_text} {excerpt}"])
    )
    result_df = find_contamination(
        docs_df,
        make_parquet_df(spark, [*items, (None, duplicate_text)], BENCHMARK_SCHEMA),
    )
    assert [row.item_ids for row in sorted(result_df.collect())] == [
        [1, 2],
        [3, 4, 5],
        [1, 2, 3, 4, 5],
    ]


def test_items_shorter_than_masks_require_full_match(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 8)]
    templates = ("{}", f"{{}} {generate_text(1, 20)}", f"{generate_text(2, 20)} {{}}")
    contaminated_docs = [
        (n, template.format(text.upper()))
        for n, text in items
        for template in templates
    ]
    clean_docs = [
        (-n, f"{generate_text(3, 9)} {replace_words(text, [n - 1])}")
        for n, text in items
    ]
    docs_df = make_parquet_df(spark, contaminated_docs + clean_docs)
    benchmark_df = make_parquet_df(spark, [*items, (8, "?")], BENCHMARK_SCHEMA)
    results = find_contamination(docs_df, benchmark_df).filter("contaminated").collect()
    assert sorted(map(tuple, results)) == [
        (n, True, n, [n]) for n, _ in contaminated_docs
    ]
    assert collect_multiset(
        decontaminate(docs_df, benchmark_df), "doc_id", "text"
    ) == Counter(clean_docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_removes_contaminated_rows_and_keeps_edge_case_rows(spark):
    leaked_text = BENCHMARK_ITEMS[1][1]
    contaminated_docs = [
        (None, leaked_text),
        (9004, leaked_text),
        (5, leaked_text),
        (5, leaked_text),
        (6, f"{generate_text(1, 200_000)} {leaked_text}"),
    ]
    docs_df = make_parquet_df(spark, make_edge_case_documents() + contaminated_docs)
    benchmark_df = make_parquet_df(
        spark,
        [(None, leaked_text), (None, leaked_text), (7, None), (8, "")],
        BENCHMARK_SCHEMA,
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        make_edge_case_documents()
    )


def test_handles_empty_tables(spark):
    docs_df = make_parquet_df(spark, BENCHMARK_ITEMS)
    benchmark_df = make_parquet_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert collect_multiset(
        decontaminate(docs_df, benchmark_df.limit(0))
    ) == collect_multiset(docs_df)
    assert find_contamination(make_parquet_df(spark, []), benchmark_df).isEmpty()


def test_detects_verbatim_benchmark_items_in_sample_documents(spark, sample_dir):
    results = {
        row.doc_id: row
        for row in queries.benchmark_overlaps(spark, sample_dir).collect()
    }
    items = read_sample_rows("benchmark")
    num_verbatim_docs = 0
    for row in read_sample_rows("documents"):
        verbatim_item_ids = {
            item["item_id"] for item in items if item["text"] in row["text"]
        }
        assert verbatim_item_ids <= set(results[row["doc_id"]].item_ids)
        num_verbatim_docs += bool(verbatim_item_ids)
    assert (
        0
        < num_verbatim_docs
        <= sum(row.contaminated for row in results.values())
        < 2 * num_verbatim_docs
    )
