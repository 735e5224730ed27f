"""Synthetic text and table helpers for the corpus operator tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.operators.scratch import materialize
from tests.support import sample_data_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally, including case variants, and one that needs quoting.
COLLIDING_COLUMNS = (
    "score predicted row document Finding finding_ had_text node words seed lines count first "
    "host tree spans matches packed fingerprint a.b"
).split()

_SYLLABLES = "ka lo mi ru sen tor vel an es ö çu".split()


def generate_text(seed, num_words: int) -> str:
    """Generate sentences of random words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


def replace_words(text: str, positions, seed=0) -> str:
    """Replace the words at the given positions with unique placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"z{seed}x{position}"
    return " ".join(words)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_parquet_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Build a DataFrame backed by multiple Parquet files, with `COLLIDING_COLUMNS` appended."""
    table = make_arrow_table(schema, rows)
    for name in COLLIDING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array(["clash"] * len(table), pa.string())
            )
    return materialize(spark.createDataFrame(table).repartition(3), "test")


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(sample_data_dir(scale)) / f"{table}.parquet").to_pylist()


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty and long texts, null and reused IDs, and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text("no id", 40)),
        (None, generate_text("no id either", 40)),
        (None, None),
        (9004, generate_text("shared id", 40)),
        (9004, generate_text("shared id again", 40)),
        (9005, generate_text("repeated", 40)),
        (9005, generate_text("repeated", 40)),
        (9006, "\n".join(generate_text(f"long {line}", 6) for line in range(30_000))),
        (9007, "x" * 50_000),
        (-9008, "😀 ΟΔΟΣ İ 日本語\u2028\x00 \xa0"),
    ]
