"""Tests for joining narrow result tables back to their texts, with and without broadcast joins."""

import pytest
from pyspark.sql import functions as F

from starcast.llm import bit_filter, corpus
from starcast.operators.scratch import materialize
from tests.llm.support import make_edge_case_documents, make_parquet_df
from tests.support import collect_multiset


@pytest.mark.parametrize(
    "row_bits, most", [(bit_filter.BITS_PER_KEY, 1010), (1, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, row_bits, most
):
    probe_df = spark.range(20_000)
    build_df = spark.range(0, 20_000, 20)
    candidates = collect_multiset(
        bit_filter.bloom_prefilter(
            probe_df, build_df.union(build_df), F.xxhash64("id"), row_bits
        )
    )
    assert (
        collect_multiset(build_df) <= candidates <= collect_multiset(probe_df)
        and candidates.total() <= most
    )


def test_join_texts_returns_texts_for_selected_documents(spark, either_join):
    texts_df = corpus.keyed_texts(make_parquet_df(spark, make_edge_case_documents()))
    short_texts_df = texts_df.filter("length(text) < 1000")
    keys_df = materialize(
        short_texts_df.select("document", "document.doc_id").distinct(), "wanted"
    )
    joined_df = corpus.join_texts(keys_df, texts_df)
    assert collect_multiset(joined_df, "doc_id", "text") == collect_multiset(
        short_texts_df, "document.doc_id", "text"
    )
    assert corpus.join_texts(keys_df.filter("doc_id = 0"), texts_df).isEmpty()


def test_deduplicate_texts_removes_duplicate_rows(spark, either_join):
    texts_df = corpus.keyed_texts(
        make_parquet_df(spark, make_edge_case_documents() + [(None, "again")] * 3000)
    )
    deduplicated_df = corpus.deduplicate_texts(
        texts_df, materialize(texts_df.select("document"), "keys")
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(texts_df.distinct())
