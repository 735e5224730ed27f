"""Content-defined chunking, per-chunk BPE encoding, and re-encoding at chunk boundaries.

Token ids are packed as little-endian unsigned 32-bit integers throughout.
"""

import re
import struct
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_ROLLING_WINDOW = 24
_ROLLING_HASH_TABLE = np.random.Generator(np.random.PCG64(0)).integers(
    2**32, size=4096, dtype=np.uint32
)
_REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED_WORD = 64

# A word boundary is the position between a word and a following space or newline. No token spans it.
_WORD_BOUNDARY = re.compile(r"[ \n](?<=\S.)", re.DOTALL)
_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# A Latin-script word between two word boundaries. Unicode normalisation cannot shift its offsets.
_PLAIN_WORD = re.compile(r"[ \n][!-~\xa1-\u024f]+")
_PROBE_TEXT = (
    "It's  a\ttest: 12,5\xa0€\xa0  é \u0301x\n\n  ΟΔΟΣ <|endoftext|> 日本...\r\n 'll "
)


def find_chunk_boundaries(text: str, mean_chars: int) -> list[int]:
    """Return chunk end offsets, splitting wherever the rolling hash falls below a threshold.

    Identical passages are therefore split the same way regardless of position. A chunk is at least
    a quarter of the mean length and contains a word boundary, so no word is split twice. An empty
    text has no chunks.
    """
    min_chars = max(1, mean_chars // 4)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    sums = np.cumsum(
        _ROLLING_HASH_TABLE[code_points % len(_ROLLING_HASH_TABLE)], dtype=np.uint32
    )
    hashes = sums[_ROLLING_WINDOW:] - sums[:-_ROLLING_WINDOW]
    candidates = (
        np.flatnonzero(hashes < (2**32 - 1) // max(1, mean_chars - min_chars))
        + _ROLLING_WINDOW
        + 1
    )

    ends = []
    start = 0
    word_boundary = _WORD_BOUNDARY.search(text, 1)
    for offset in candidates.tolist():
        if (
            word_boundary
            and word_boundary.start() < offset
            and start + min_chars <= offset < len(text)
        ):
            ends.append(start := offset)
            word_boundary = _WORD_BOUNDARY.search(text, offset + 1)
    return [*ends, len(text)] if text else []


class _WordTokenCache(dict):
    """Token ids by word. Caches the first short words seen, which include all the common ones."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return self._remembered(word, struct.pack(f"<{len(ids)}I", *ids))

    def of_all(self, words: Sequence[str]) -> list[bytes]:
        """Look up each word. Cache misses that are safe to concatenate are encoded in one call."""
        word_ids = list(map(self.get, words))
        misses = [(i, words[i]) for i, ids in enumerate(word_ids) if ids is None]
        batch = [(i, word) for i, word in misses if _PLAIN_WORD.fullmatch(word)]
        encoding = self._tokenizer.encode(
            "".join(w for _, w in batch), add_special_tokens=False
        )
        packed = np.array(encoding.ids, "<u4").tobytes()
        word_starts = np.cumsum([0, *(len(word) for _, word in batch)])
        bounds = ID_BYTES * np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        for (i, word), (byte_start, byte_end) in zip(batch, pairwise(bounds.tolist())):
            word_ids[i] = self._remembered(word, packed[byte_start:byte_end])
        for i, word in misses:
            if word_ids[i] is None:
                word_ids[i] = self[word]
        return word_ids

    def _remembered(self, word: str, ids: bytes) -> bytes:
        if len(self) < _REMEMBERED_WORDS and len(word) <= _LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids


class ChunkCodec:
    """Encodes and decodes with a `tokenizers` BPE file whose tokens never span a word boundary."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = _WordTokenCache(self._tokenizer)

    def check(self) -> None:
        """Raise ValueError if a probe text encodes differently word by word than as a whole."""
        cache = _WordTokenCache(self._tokenizer)
        per_word_ids = b"".join(cache[word] for word in _WORD.findall(_PROBE_TEXT))
        if not per_word_ids == cache[_PROBE_TEXT] == self.encode([_PROBE_TEXT])[0]:
            raise ValueError(
                "this tokenizer lets a word's ids depend on its neighbours"
            )

    def encode(self, chunks: Sequence[str]) -> list[bytes]:
        """Encode each chunk independently, looking up each distinct word only once."""
        words, chunk_offsets = _split_at_word_boundaries(chunks)
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._word_ids.of_all(distinct), pa.large_binary()).take(
            dict_array.indices
        )
        ids_by_chunk = pa.LargeListArray.from_arrays(chunk_offsets, ids)
        return pc.binary_join(
            ids_by_chunk, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def join(self, text: str, chunks: Iterable[tuple[int, bytes]]) -> bytes:
        """Merge independently encoded `(end offset, ids)` chunks into the ids of the full text."""
        ids, start = bytearray(), 0
        for end, chunk_ids in chunks:
            self._append(ids, chunk_ids, text, start, end)
            start = end
        return bytes(ids)

    def decode(self, encoded: Sequence[bytes]) -> list[str]:
        """Decode packed ids exactly as the tokenizer's `decode` would, keeping special tokens."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
        if self._tokenizer.decoder is None and ids.max(initial=0) < len(self._tokens):
            tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).to_pylist()
        sequences = (
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        )
        return [
            self._tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
        ]

    def _append(
        self, ids: bytearray, chunk_ids: bytes, text: str, start: int, end: int
    ) -> None:
        """Append a chunk, re-encoding a growing window around its start until the ids converge.

        They converge when the outermost token on each side of the window is unchanged, and each
        half of the window, encoded separately, yields exactly the ids it replaces.
        """
        left = right = start
        while start:
            left = _previous_word_boundary(text, left - (start - left))
            word_boundary = _WORD_BOUNDARY.search(
                text, right + (right - start) + 1, end
            )
            right = word_boundary.start() if word_boundary else end
            tail, head, merged = (
                b"".join(map(self._word_ids.__getitem__, _WORD.findall(text[span])))
                for span in (
                    slice(left, start),
                    slice(start, right),
                    slice(left, right),
                )
            )
            left_matches = ids.endswith(tail) and merged[:ID_BYTES] == tail[:ID_BYTES]
            right_matches = (
                chunk_ids.startswith(head) and merged[-ID_BYTES:] == head[-ID_BYTES:]
            )
            if (left_matches or left == 0) and (right_matches or right == end):
                ids[len(ids) - len(tail) if left else 0 :] = merged
                chunk_ids = chunk_ids[len(head) :] if right < end else b""
                break
        ids += chunk_ids

    @cached_property
    def _tokens(self) -> pa.Array:
        """The vocabulary indexed by token id, up to the first missing id."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            takewhile(lambda token: token is not None, tokens), pa.large_string()
        )


def _split_at_word_boundaries(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and each text's offset into it followed by the total."""
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    padded = np.frombuffer(b"   " + data + b" ", np.uint8)
    prev3, prev2, prev1, current = (padded[i : i + len(data) + 1] for i in range(4))
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    after_word = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_start = after_word & ((current == ord(" ")) | (current == ord("\n")))
    bounds = np.cumsum([0, *map(len, encoded)])
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return words, np.searchsorted(starts, bounds)


def _previous_word_boundary(text: str, position: int) -> int:
    """Return the last word boundary before `position`, or 0 if there is none."""
    lookback = 32
    while position > 0:
        start = max(0, position - lookback)
        if offsets := [
            match.start() for match in _WORD_BOUNDARY.finditer(text, start, position)
        ]:
            return offsets[-1]
        position, lookback = start, 2 * lookback
    return 0
