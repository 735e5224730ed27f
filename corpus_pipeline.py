"""Training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names. See the operators' docstrings for how nulls, empty text, ties and
duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.cli import main
from starcast.llm import bpe, decontamination, line_dedup, near_dedup, quality
from starcast.llm.corpus import read_table, unique_column_name
from starcast.operators.scratch import scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the training labels in `sf_dir`."""
    labels = quality.training_labels(read_table(spark, sf_dir, "labels"))
    return quality.accepted(docs, quality.fit(docs, labels))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become blank as a result.

    Recomputes `n_chars` if present. Documents whose text was already null or blank are kept.
    """
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    had_text_col = unique_column_name(docs, "had_text")
    deduped_df = line_dedup.remove_repeated_lines(
        docs.withColumn(had_text_col, has_text)
    )
    filtered_df = deduped_df.filter(has_text | ~F.col(had_text_col)).drop(had_text_col)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(docs, bpe.default_tokenizer_path(), decoded=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, releasing each stage's input once its output is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    with scratch_scope() as materialize_output:
        return materialize_output(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir), name
        )


if __name__ == "__main__":
    main(jobs={"run": run})
