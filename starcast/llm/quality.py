"""A quality classifier that learns passage-level attention from document-level labels.

Passages are encoded on the executors. The network is trained on a bounded sample of the labelled
documents, and then scores every passage of every text in one scan without a shuffle.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.attention import (
    NUM_SURFACE_FEATURES,
    Bags,
    ForwardPass,
    Weights,
    train,
)
from starcast.llm.batches import map_arrow_columns
from starcast.llm.corpus import spread, text_or_empty
from starcast.operators.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_EXAMPLE_SCHEMA = (
    "word_counts array<bigint>, surface array<double>, buckets array<smallint>"
)


def is_held_out() -> Column:
    """Return true for the 20% of `doc_id`s held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """Return `doc_id` and `label`, read from `label_col`, for the rows that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_passages: int = 100_000,
    steps: int = 300,
) -> Weights:
    """Train the classifier on `labels`, which assigns a `label` of 0 or 1 to some `doc_id`s.

    Whole documents are sampled by a hash of the id, up to `max_documents` documents and
    `max_passages` passages in total. Null ids, null labels and labels of unknown ids are ignored;
    multiple labels for one id are averaged; duplicate rows count once. With no training examples,
    the model scores everything 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text")
        .distinct()
    )
    with scratch_scope():
        encoded = materialize(
            map_arrow_columns(texts, ["text"], _EXAMPLE_SCHEMA, _encode_features),
            "examples",
        )
        sample = (
            _sample_within_limits(encoded, max_documents, max_passages)
            .toArrow()
            .sort_by("draw")
        )
    examples = [
        Bags(
            np.array([len(counts)]),
            counts,
            surface.reshape(-1, NUM_SURFACE_FEATURES),
            buckets,
        )
        for counts, surface, buckets in zip(
            *(sample[name].to_numpy() for name in ("word_counts", "surface", "buckets"))
        )
    ]
    return train(examples, sample["label"].to_numpy(), steps)


def score(docs: DataFrame, weights: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], and `predicted` (1 if score >= threshold).

    `n_passages` is the number of passages, and `key_passage` is the zero-based index of the one
    with the highest attention weight; ties go to the first. The score depends only on the text, so
    identical texts get identical scores. A null or empty text counts as one empty passage. Other
    columns are ignored, and empty input yields empty output.
    """
    scored = _with_scores(spread(docs).select("doc_id", "text"), weights)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "n_passages", "key_passage")


def accepted(
    docs: DataFrame, weights: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at or above the threshold, with all columns unchanged."""
    rows = spread(docs).select(F.struct("*").alias("row"), "text")
    return (
        _with_scores(rows, weights).filter(F.col("score") >= threshold).select("row.*")
    )


def _sample_within_limits(
    encoded: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    sizes = (
        encoded.select("draw", F.size("word_counts"))
        .orderBy("draw")
        .take(max_documents)
    )
    running_totals = accumulate(num_passages for _, num_passages in sizes)
    sample_keys = [
        key for (key, _), total in zip(sizes, running_totals) if total <= max_passages
    ]
    return encoded.filter(
        F.col("draw") <= sample_keys[-1] if sample_keys else F.lit(False)
    )


def _encode_features(texts: pa.Array):
    bags = Bags.of(texts).split()
    return zip(*((bag.word_counts, bag.surface.ravel(), bag.buckets) for bag in bags))


def _with_scores(df: DataFrame, weights: Weights) -> DataFrame:
    def score_batch(texts: pa.Array):
        bags = Bags.of(texts)
        forward = ForwardPass(weights, bags)
        attention = np.split(
            forward.attention.round(9), np.cumsum(bags.passage_counts)[:-1]
        )
        # Round off floating-point noise, which depends on a row's position in a matrix product.
        return (
            forward.probability.round(9),
            bags.passage_counts,
            list(map(np.argmax, attention)),
        )

    output_schema = "score double, n_passages bigint, key_passage bigint"
    return map_arrow_columns(
        df.withColumn("text", text_or_empty()), ["text"], output_schema, score_batch
    )
