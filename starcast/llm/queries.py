"""Entry points of the corpus jobs. Each reads its tables from `<corpus_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    bpe,
    chat,
    decontamination,
    extraction,
    licenses,
    line_dedup,
    near_dedup,
    quality,
    reply_trees,
    secret_scan,
    simhash,
)
from starcast.llm.corpus import read_table, text_or_empty
from starcast.operators.scratch import materialize


def quality_scores(
    spark: SparkSession, corpus_dir: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Train the quality classifier on the labels that are not held out and score every document."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = quality.training_labels(read_table(spark, corpus_dir, "labels"))
    scores = quality.score(docs, quality.fit(docs, labels), threshold)
    return scores.select(
        "doc_id", quality.is_held_out().alias("held_out"), *scores.columns[1:]
    )


def license_matches(
    spark: SparkSession, corpus_dir: str, min_coverage: float = licenses.MIN_COVERAGE
) -> DataFrame:
    """List the licenses detected in each document, with their positions."""
    docs = read_table(spark, corpus_dir, "documents")
    return licenses.find_licenses(docs, min_coverage=min_coverage)


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extraction.extract_articles(read_table(spark, corpus_dir, "pages"))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle similarity of at least 75%; keep one per cluster."""
    return near_dedup.find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def formatted_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as one training text, with a loss mask over the assistant turns."""
    turns = read_table(spark, corpus_dir, "conversations")
    return chat.format_conversations(reply_trees.ReplyTrees.of_turns(turns))


def document_fingerprints(
    spark: SparkSession,
    corpus_dir: str,
    radius: int = simhash.RADIUS,
    blocks: int = simhash.BLOCKS,
) -> DataFrame:
    """Fingerprint every document, and count the documents within a Hamming radius of it."""
    fingerprints = simhash.compute_fingerprints(
        read_table(spark, corpus_dir, "documents")
    )
    return simhash.with_neighbours(
        materialize(fingerprints, "fingerprints"), radius, blocks
    )


def deduplicated_lines(
    spark: SparkSession, corpus_dir: str, window: int = line_dedup.WINDOW_LINES
) -> DataFrame:
    """Remove from each document the line sequences that occur earlier in the corpus."""
    text = text_or_empty()
    line_count = (
        F.when(text == "", 0).otherwise(F.size(F.split(text, "\n", -1))).cast("bigint")
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.remove_repeated_lines(
        docs.withColumn("n_lines", line_count), window
    )
    return deduplicated.withColumn("n_removed_lines", F.col("n_lines") - line_count)


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    `spans` lists them all as kind:start:end. `base_sha256` is the digest of that list, excluding
    the spans detected by entropy alone.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.ENTROPY_KIND
    )
    return secret_scan.find_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the token count and digests of both results.

    If `tokenizer_path` is not set, the vocabulary is loaded from the `TOKENIZER_DIR` directory.
    """
    docs = read_table(spark, corpus_dir, "documents")
    return bpe.encode(
        docs, tokenizer_path or bpe.default_tokenizer_path(), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
