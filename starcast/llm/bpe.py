"""BPE encoding and decoding. Chunks shared between documents are encoded only once.

1. A rolling hash splits all texts into chunks; only their digests and positions are stored.
2. Each duplicated chunk is encoded once, from one document that contains it.
3. A skew-aware join attaches its token ids to every occurrence. Each document then encodes its
   remaining chunks and repairs the chunk boundaries, which gives exactly the same ids as encoding
   the whole text.

Texts and token ids are compressed wherever joining them requires a shuffle.
"""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starcast.llm.batches import map_arrow_columns
from starcast.llm.chunk_codec import ID_BYTES, ChunkCodec, find_chunk_boundaries
from starcast.llm.corpus import keyed_texts, join_texts
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize, scratch_scope
from starcast.operators.sizing import materialize_if_large

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_CHARS = 1024

# In bytes of input. Encoding uses over a hundred bytes of working memory per byte of text.
_ENCODE_BATCH_SIZE = 2**18
_CHUNKS_SCHEMA = "chunks array<struct<digest: binary, start: int, end: int>>"


class _BroadcastCodec:
    """A broadcast tokenizer file. Each worker builds the codec once and caches it across tasks."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        ChunkCodec(tokenizer_json).check()
        self._shared = spark.sparkContext.broadcast({"json": tokenizer_json})

    @property
    def value(self) -> ChunkCodec:
        cache = self._shared.value
        if "codec" not in cache:
            cache["codec"] = ChunkCodec(cache["json"])
        return cache["codec"]


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and `token_ids` (little-endian 32-bit integers).

    The token ids match the `tokenizers` library's output for the whole text, without added special
    tokens, truncation or padding. If `decoded` is set, a column of that name holds the decoded
    text. A null or empty text has no tokens. Duplicate rows get the same result, `doc_id` may be
    null or non-unique, other columns are ignored, and empty input gives empty output.
    """
    codec = _BroadcastCodec(docs.sparkSession, tokenizer_path)
    texts = keyed_texts(docs)

    def encode_batch(compressed_texts: pa.Array, reused_chunks: pa.Array):
        decompress = zstandard.ZstdDecompressor().decompress
        batch = [
            decompress(blob).decode(errors="replace")
            for blob in compressed_texts.to_pylist()
        ]
        cached_ids = [
            {c["start"]: decompress(c["ids"]) for c in chunks or ()}
            for chunks in reused_chunks.to_pylist()
        ]
        token_ids = _encode_with_cached_chunks(
            codec.value, batch, cached_ids, chunk_chars
        )
        columns = [[len(ids) // ID_BYTES for ids in token_ids], token_ids]
        return [*columns, codec.value.decode(token_ids)] if decoded else columns

    shared_chunks = _encode_shared_chunks(texts, codec, chunk_chars)
    # A broadcast join would put compression and encoding in one task, needing two Python workers.
    joined = _pack_texts(texts).join(shared_chunks.hint("merge"), "document", "left")
    output_schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decoded else ""
    )
    input_df = joined.select("document.doc_id", "packed", "reused")
    return map_arrow_columns(
        input_df, ["packed", "reused"], output_schema, encode_batch, _ENCODE_BATCH_SIZE
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `token_ids`, returning its `doc_id` and `text`.

    Special tokens are kept. Null or empty ids give an empty text, and other columns are ignored.
    """
    codec = _BroadcastCodec(encoded.sparkSession, tokenizer_path)

    def decode_batch(token_ids: pa.Array):
        return [codec.value.decode([ids or b"" for ids in token_ids.to_pylist()])]

    return map_arrow_columns(
        encoded.select("doc_id", "token_ids"),
        ["token_ids"],
        "text string",
        decode_batch,
    )


def _encode_with_cached_chunks(
    codec: ChunkCodec,
    texts: list[str],
    cached_ids: list[dict[int, bytes]],
    chunk_chars: int,
) -> list[bytes]:
    """Encode each text, reusing the token ids in `cached_ids`, keyed by chunk start offset."""
    chunk_spans = [
        list(pairwise([0, *find_chunk_boundaries(text, chunk_chars)])) for text in texts
    ]
    rows = list(zip(texts, chunk_spans, cached_ids))
    new_ids = iter(
        codec.encode(
            [
                text[a:b]
                for text, spans, cache in rows
                for a, b in spans
                if a not in cache
            ]
        )
    )
    return [
        codec.join(
            text, [(b, cache[a] if a in cache else next(new_ids)) for a, b in spans]
        )
        for text, spans, cache in rows
    ]


def _pack_texts(texts: DataFrame) -> DataFrame:
    def compress_batch(batch: pa.Array):
        compress = zstandard.ZstdCompressor(level=1).compress
        return [list(map(compress, batch.cast(pa.large_binary()).to_pylist()))]

    return map_arrow_columns(texts, ["text"], "packed binary", compress_batch)


def _encode_shared_chunks(
    texts: DataFrame, codec: _BroadcastCodec, chunk_chars: int
) -> DataFrame:
    """Encode each duplicated chunk once and return one row per `document` that contains any.

    `reused` lists the `start` offset and compressed token `ids` of the document's shared chunks.
    """

    def chunk_text(text: str) -> list[tuple]:
        ends = find_chunk_boundaries(text, chunk_chars)
        return [
            (xxh3_128_digest(text[a:b].encode()), a, b)
            for a, b in zip([0, *ends], ends)
        ]

    def chunk_batch(batch: pa.Array):
        return [list(map(chunk_text, batch.to_pylist()))]

    def encode_assigned_chunks(batch: pa.Array, assigned_chunks: pa.Array):
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = list(zip(batch.to_pylist(), assigned_chunks.to_pylist()))
        chunk_texts = [
            text[chunk["start"] : chunk["end"]]
            for text, chunks in rows
            for chunk in chunks
        ]
        ids = map(compress, codec.value.encode(chunk_texts))
        return [
            [[(chunk["digest"], next(ids)) for chunk in chunks] for _, chunks in rows]
        ]

    with scratch_scope() as materialize_result:
        occurrences = map_arrow_columns(
            texts, ["text"], _CHUNKS_SCHEMA, chunk_batch
        ).select("document", F.inline("chunks"))
        occurrences = materialize(occurrences, "chunks")
        position = F.struct("document", "start", "end")
        shared_chunks = (
            occurrences.groupBy("digest")
            .agg(F.min(position).alias("first"), F.max(position).alias("last"))
            .filter("first != last")
        )
        shared_chunks = materialize(
            shared_chunks.select("digest", "first.*"), "shared-chunks"
        )

        assignments = shared_chunks.groupBy("document").agg(
            F.collect_list(F.struct("digest", "start", "end")).alias("owned")
        )
        source_docs = join_texts(materialize_if_large(assignments), texts)
        output_schema = "encoded array<struct<digest: binary, ids: binary>>"
        encoded = map_arrow_columns(
            source_docs,
            ["text", "owned"],
            output_schema,
            encode_assigned_chunks,
            _ENCODE_BATCH_SIZE,
        )
        encoded = encoded.select(F.inline("encoded")).dropDuplicates(["digest"])
        encoded = materialize(encoded, "chunk-ids")

        reused_chunks = (
            lookup_join(occurrences.drop("end"), Lookup(encoded, "digest"), stored=True)
            .groupBy("document")
            .agg(F.collect_set(F.struct("start", "ids")).alias("reused"))
        )
        return materialize_result(reused_chunks, "reused-chunks")
