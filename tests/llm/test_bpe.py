"""Tests comparing chunked BPE encoding with full-text encoding by the tokenizers library."""

import hashlib
import os
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from starcast.llm import bpe, queries
from starcast.llm.chunk_codec import ChunkCodec, find_chunk_boundaries
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x1c\u3000'sé\u0301Σİ1.!日😀",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]


@cache
def both(name: str = bpe.TOKENIZER_FILE) -> tuple[Tokenizer, ChunkCodec]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), ChunkCodec(tokenizer_json)


def whole(tokenizer: Tokenizer, text: str | None) -> tuple[int, bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    packed = struct.pack(f"<{len(ids)}I", *ids)
    return len(ids), packed, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [bpe.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), min_size=40),
    st.integers(2, 30),
)
def test_joined_chunks_match_full_text_encoding(name, fragments, chunk_chars):
    (tokenizer, codec), text = both(name), "".join(fragments * 2)
    ends = find_chunk_boundaries(text, chunk_chars)
    ids = codec.join(
        text, zip(ends, codec.encode([text[a:b] for a, b in zip([0, *ends], ends)]))
    )
    assert (ids, *codec.decode([ids])) == whole(tokenizer, text)[1:]


def test_chunk_boundaries_are_independent_of_passage_offset():
    def split_chunks(text: str) -> set[str]:
        ends = find_chunk_boundaries(text, 256)
        return {text[start:end] for start, end in zip([0, *ends], ends)}

    passage = generate_text(1, 3000)
    shared_chunks = split_chunks(f"{generate_text(2, 77)} {passage}") & split_chunks(
        f"{passage} {generate_text(3, 50)}"
    )
    assert sum(map(len, shared_chunks)) > 0.9 * len(passage)
    assert 150 < len(passage) / len(shared_chunks) < 400


def test_rejects_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_str(both()[0].to_str())
    tokenizer.normalizer = normalizers.Prepend("x")
    with pytest.raises(ValueError, match="neighbours"):
        ChunkCodec(tokenizer.to_str()).check()


def test_encode_matches_reference_on_shared_passages_and_edge_cases(spark, either_join):
    passage = generate_text("shared", 120)
    docs = [
        (i, f"{generate_text(i, i % 7)} {passage}{generate_text(-i, i % 5)}")
        for i in range(300)
    ]
    docs += [*make_edge_case_documents(), (300, passage * 20)]
    encoded_df = bpe.encode(
        make_parquet_df(spark, docs), bpe.default_tokenizer_path(), 128, decoded=True
    )
    assert collect_multiset(encoded_df) == Counter(
        (doc_id, *whole(both()[0], text)) for doc_id, text in docs
    )


def test_decodes_stored_ids_and_encodes_empty_input(spark):
    _, ids, text = whole(both()[0], "Héllo <|endoftext|>")
    encoded_df = make_parquet_df(
        spark, [(1, ids), (2, b""), (None, None)], "doc_id long, token_ids binary"
    )
    decoded_df = bpe.decode(encoded_df, bpe.default_tokenizer_path())
    assert collect_multiset(decoded_df) == Counter([(1, text), (2, ""), (None, "")])
    assert bpe.encode(
        make_parquet_df(spark, []), bpe.default_tokenizer_path()
    ).isEmpty()


def test_token_digests_match_reference_on_sample_data(spark, sample_dir):
    def compute_digests(count: int, ids: bytes, decoded: str) -> tuple:
        return (
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    assert collect_multiset(queries.token_digests(spark, sample_dir)) == Counter(
        (row["doc_id"], *compute_digests(*whole(both()[0], row["text"])))
        for row in read_sample_rows("documents")
    )
