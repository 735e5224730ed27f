"""End-to-end pipeline tests on sample documents, with one test case injected per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_arrow_table,
    replace_words,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
JUNK, COPY, NEAR_COPY, LEAK, QUOTING = range(5001, 5006)


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    rows = read_sample_rows("documents")
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows("labels") if row["quality"]
    }
    words = [
        word
        for row in rows
        if row["doc_id"] in high_quality_ids
        for word in row["text"].split()
    ]
    # Take every seventh word of high-quality texts to build new lines that pass the quality filter.
    lines = [" ".join(words[start : start + 280 : 7]) for start in range(0, 5600, 280)]
    injected_texts = {
        5000: "\n".join(lines[:4]),
        JUNK: "BUY!! NOW!! " * 60,
        COPY: "\n".join(lines[:4]),
        NEAR_COPY: replace_words(" ".join(lines[:4]), [50]),
        LEAK: f"{lines[4]} {read_sample_rows('benchmark')[0]['text']} {lines[5]}",
        QUOTING: "\n".join([lines[6], *lines[:3], lines[7]]),
        None: lines[8],
    }
    injected_rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in injected_texts.items()
    ]
    edge_case_rows = [
        injected_rows[0],
        (6000, None, None, None, None),
        (6001, "", "en", "web", 0),
    ]
    return [tuple(row.values()) for row in rows] + injected_rows + edge_case_rows


def test_each_stage_removes_its_target_and_full_run_matches(spark, documents, tmp_path):
    pq.write_table(make_arrow_table(SCHEMA, documents), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(
            pa.Table.from_pylist(read_sample_rows(name)), tmp_path / f"{name}.parquet"
        )

    docs_df = make_parquet_df(spark, documents, SCHEMA)
    expected_ids = {None, *range(5000, 5006)}
    for (_, stage), target_id in zip(
        corpus_pipeline.STAGES, (JUNK, COPY, NEAR_COPY, LEAK)
    ):
        filtered_df = stage(spark, docs_df, str(tmp_path))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df.checkpoint()
        expected_ids.remove(target_id)
        injected_rows = docs_df.filter(
            "doc_id IS NULL OR doc_id BETWEEN 5000 AND 5999"
        ).collect()
        assert {row.doc_id for row in injected_rows} == expected_ids
    (quoting_row,) = (row for row in injected_rows if row.doc_id == QUOTING)
    assert quoting_row.text.count("\n") == 1 and quoting_row.n_chars == len(
        quoting_row.text
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_multiset(encoded_df, "doc_id") == collect_multiset(docs_df, "doc_id")
    assert encoded_df.count() > 0.7 * len(documents)
    assert encoded_df.filter("length(token_ids) != 4 * n_tokens").isEmpty()


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_parquet_df(spark, [], SCHEMA), sample_dir).isEmpty()
