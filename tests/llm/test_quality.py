"""Tests for the attention classifier's gradients, held-out accuracy and key passage selection."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.llm import attention, quality, queries
from starcast.llm.corpus import read_table
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

LABEL_SCHEMA = "doc_id bigint, label int"
WORDS_PER_PASSAGE = attention.PASSAGE_WORDS


def generate_text_with_spam(seed, n_passages: int, spam_index: int | None) -> str:
    """Generate synthetic text, with spam words in the passage at `spam_index` unless it is None."""
    words = generate_text(seed, n_passages * WORDS_PER_PASSAGE).split()
    if spam_index is not None:
        words[
            spam_index * WORDS_PER_PASSAGE : (spam_index + 1) * WORDS_PER_PASSAGE : 8
        ] = ["casino", "pills"] * 4
    return " ".join(words)


@pytest.fixture(scope="module")
def weights(spark):
    docs = [
        (i, generate_text_with_spam(i, 2 + i % 5, i % 4 // 2 if i % 2 else None))
        for i in range(300)
    ]
    labels = [(i, 1 - i % 2) for i in range(300)] + [
        (None, 1),
        (3, None),
        (4, 1),
        (777, 0),
    ]
    return quality.fit(
        make_parquet_df(spark, docs + make_edge_case_documents()),
        make_parquet_df(spark, labels, LABEL_SCHEMA),
    )


def test_gradients_match_finite_differences():
    bags = attention.Bags.of(
        pa.array([generate_text(1, 200), "", generate_text(2, 70)])
    )
    labels = np.array([1.0, 0.0, 0.0])
    rng = np.random.default_rng(0)
    initial_params = attention.train([], labels, steps=0)
    params = {
        name: rng.normal(size=value.shape) / 3 for name, value in initial_params.items()
    }

    def compute_loss(model_params) -> float:
        probability = attention.ForwardPass(model_params, bags).probability
        return -np.mean(np.log(np.where(labels, probability, 1 - probability)))

    for name, gradient in attention.ForwardPass(params, bags).gradients(labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(params | {name: params[name] + step}) - compute_loss(
            params | {name: params[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels_by_id = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels_by_id
    ]
    is_correct = [row.predicted == labels_by_id[row.doc_id] for row in held_out_rows]
    assert len(scored_rows) == len(read_sample_rows("documents"))
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)


def test_excludes_held_out_labels_from_training(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_label = F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corrupted_df = labels_df.withColumn("quality", flipped_label)
    assert collect_multiset(corrupted_df) != collect_multiset(labels_df)
    assert collect_multiset(quality.training_labels(corrupted_df)) == collect_multiset(
        quality.training_labels(labels_df)
    )


def test_attention_finds_spam_passage_at_end_of_long_text(spark, weights):
    docs_df = make_parquet_df(
        spark,
        [
            (1, generate_text_with_spam("new", 30, 29)),
            (2, generate_text_with_spam("new", 30, None)),
        ],
    )
    spam_row, clean_row = quality.score(docs_df, weights).orderBy("doc_id").collect()
    assert (spam_row.predicted, spam_row.n_passages, spam_row.key_passage) == (
        0,
        30,
        29,
    )
    assert clean_row.predicted == 1


def test_edge_case_scores_depend_only_on_text(spark, weights):
    docs_df = make_parquet_df(
        spark, [*make_edge_case_documents(), (1, generate_text_with_spam("spam", 2, 1))]
    )
    scored_rows = quality.score(docs_df, weights).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )

    accepted_df = quality.accepted(docs_df, weights)
    assert accepted_df.dtypes == docs_df.dtypes and not collect_multiset(
        accepted_df
    ) - collect_multiset(docs_df)
    assert (
        accepted_df.count()
        == sum(row.predicted for row in scored_rows)
        < len(scored_rows)
    )


def test_enforces_sample_limit_and_untrained_model_scores_one_half(spark):
    docs_df = make_parquet_df(spark, [(1, generate_text(1, 5 * WORDS_PER_PASSAGE))])
    labels_df = make_parquet_df(spark, [(1, 0)], LABEL_SCHEMA)
    for untrained_weights in (
        quality.fit(docs_df, labels_df, max_passages=4),
        quality.fit(docs_df.limit(0), labels_df),
    ):
        assert collect_multiset(
            quality.score(docs_df, untrained_weights), "score", "predicted"
        ) == {(0.5, 1): 1}
    assert quality.score(make_parquet_df(spark, []), untrained_weights).isEmpty()
