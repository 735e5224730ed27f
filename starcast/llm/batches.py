"""Apply Python functions to DataFrames in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2**20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(text_ids, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these lengths (exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about `slice_bytes` of `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff(start_offsets(sizes) // slice_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def map_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_schema: str,
    func: Callable[..., Iterable[Sequence]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `input_cols` with the columns in the DDL `output_schema`, keeping all other columns.

    `func` receives one Arrow array per input column and returns one sequence per output column,
    with a value for each row. The first input column should be the largest: each call receives
    about `slice_bytes` of it.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    output_fields = StructType.fromDDL(output_schema).fields
    types = [to_arrow_type(field.dataType) for field in output_fields]
    names = [field.name for field in passthrough_fields + output_fields]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0], slice_bytes):
            values = func(*(batch[name] for name in input_cols))
            columns = [batch[field.name] for field in passthrough_fields] + list(
                map(pa.array, values, types)
            )
            yield pa.record_batch(columns, names=names)

    return map_batches(
        df, transform_batches, StructType(passthrough_fields + output_fields)
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` with a small batch size limit, unless the session already sets one.

    With text data, the default batch of 10,000 rows fills the executor's off-heap buffers.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, str(_BATCH_BYTES))
    return df.mapInArrow(func, schema)
