"""Shingling, circulant MinHash signatures, and exact Jaccard clustering of a few hundred sets."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.batches import Words, hash_strings, start_offsets

# Odd multipliers of the SplitMix64 and MurmurHash3 finalisers.
_MIX_64 = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_MIX_32 = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

_SHINGLE_BATCH_SIZE = 512
_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles, ASCII-lowercased, as sorted hashes.

    A text with fewer words yields a single shingle of all of them; one with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text to separate it from the next and to complete a short text's shingle.
    offsets = start_offsets(words.counts + width)
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    shifts = np.repeat(offsets - start_offsets(words.counts), words.counts)
    padded[np.arange(len(words.codes)) + shifts] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = _hash_rows(np.lib.stride_tricks.sliding_window_view(padded, width))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def minhash_signature(shingles: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute a set's C-MinHash (Li and Li, 2021) from two permutations of the 32-bit integers.

    The first permutation randomises the elements. Coordinate k is the minimum over those elements
    of the second permutation, circularly shifted by k positions.
    """
    permuted = _first_permutation(shingles.astype(np.uint32))
    shifts = np.arange(num_hashes, dtype=np.uint32)
    signature = np.full(num_hashes, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
        shifted = permuted[start : start + _SHINGLE_BATCH_SIZE] - shifts[:, None]
        np.minimum(signature, _second_permutation(shifted).min(axis=1), out=signature)
    return signature


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute each signature's LSH keys by hashing each band's index and coordinates."""
    coordinates = signatures.reshape(len(signatures) * num_bands, -1)
    band_ids = np.tile(np.arange(num_bands, dtype=np.uint32), len(signatures))
    return (
        _hash_rows(np.column_stack([band_ids, coordinates]))
        .view(np.int64)
        .reshape(-1, num_bands)
    )


def cluster_by_jaccard(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component.

    Two sets are connected if their exact Jaccard similarity is at least `threshold`.
    """
    sizes = np.array([len(s) for s in sets])
    intersections = _intersection_sizes(sets, sizes)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sets))
    while (
        (min_labels := np.where(adjacency, labels, len(sets)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count shared elements by multiplying the sets' incidence matrix by its transpose."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(matrix), np.uint64)
    for column in matrix.T:
        hashes += column
        for multiplier in _MIX_64:
            hashes *= multiplier
            hashes ^= hashes >> np.uint64(31)
    return hashes


def _first_permutation(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint32(16)
    values *= _MIX_32[1]
    return values ^ (values >> np.uint32(13))


def _second_permutation(values: np.ndarray) -> np.ndarray:
    values *= _MIX_32[0]
    values ^= values >> np.uint32(15)
    values *= _MIX_32[1]
    return values
