"""Tests for SimHash fingerprints and block-table neighbour search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import queries, simhash
from tests.llm.support import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_is_weighted_majority_of_term_hash_bits(spark):
    words = f"{generate_text(1, 60)} a b a b".split()
    terms = {" ".join(words[i : i + 2]) for i in range(len(words))}
    term_hashes = (
        make_parquet_df(spark, enumerate(terms))
        .select("text", F.xxhash64("text"))
        .collect()
    )
    expected = sum(
        2**bit
        for bit in range(64)
        if sum(
            len(term).bit_length() * (1 if h >> bit & 1 else -1)
            for term, h in term_hashes
        )
        > 0
    )
    (row,) = simhash.compute_fingerprints(
        make_parquet_df(spark, [(1, "\n ".join(words).upper())])
    ).collect()
    assert row.fingerprint % 2**64 == expected


def test_hamming_distance_grows_with_edit_size_regardless_of_position(spark):
    text = generate_text(1, 30_000)
    texts = [
        text,
        replace_words(text, [7]),
        replace_words(text, range(20_000, 30_000)),
        generate_text(2, 30_000),
    ]
    fingerprints = dict(
        simhash.compute_fingerprints(make_parquet_df(spark, enumerate(texts))).collect()
    )
    small_edit_dist, large_edit_dist, unrelated_dist = (
        hamming_distance(fingerprints[0], fingerprints[i]) for i in (1, 2, 3)
    )
    assert small_edit_dist <= simhash.RADIUS < large_edit_dist < unrelated_dist


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7)])
def test_radius_search_matches_brute_force(spark, either_join, radius, blocks):
    """Cluster half of the fingerprints around one value so that buckets span several pages."""
    rng = random.Random(radius)
    values = [
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    ]
    for centre in (rng.getrandbits(64) for _ in range(150)):
        values += [
            centre ^ sum(2**b for b in rng.sample(range(64), k)) for k in range(6)
        ]
    unsigned = np.array(values, np.uint64)
    within_radius = np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius
    fingerprints_df = make_parquet_df(
        spark, enumerate(unsigned.view(np.int64).tolist()), FINGERPRINT_SCHEMA
    )
    rows = (
        simhash.with_neighbours(fingerprints_df, radius, blocks)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_neighbours for row in rows] == (
        within_radius.sum(axis=1) - 1
    ).tolist()
    assert [row.first_neighbour_id for row in rows] == within_radius.argmax(
        axis=1
    ).tolist()


def test_exact_duplicates_in_sample_data_are_neighbours(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_fingerprints(spark, sample_dir).collect()
    }
    first_id_by_text = {}
    for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"]):
        first_id = first_id_by_text.setdefault(row["text"], row["doc_id"])
        assert rows_by_id[row["doc_id"]].fingerprint == rows_by_id[first_id].fingerprint
        assert rows_by_id[row["doc_id"]].first_neighbour_id <= first_id


def test_handles_edge_case_rows(spark):
    fingerprints = collect_multiset(
        simhash.compute_fingerprints(make_parquet_df(spark, make_edge_case_documents()))
    )
    assert fingerprints.total() == len(set(make_edge_case_documents()))
    assert {doc_id for doc_id, fingerprint in fingerprints if not fingerprint} == {
        None,
        9001,
        9002,
        9003,
    }

    rows = [(None, 0), (2, 1), (2, 1), (3, None)]
    assert collect_multiset(
        simhash.with_neighbours(make_parquet_df(spark, rows, FINGERPRINT_SCHEMA))
    ) == {
        (None, 0, 2, 2): 1,
        (2, 1, 2, 2): 2,
        (3, None, None, None): 1,
    }
    assert simhash.with_neighbours(
        simhash.compute_fingerprints(make_parquet_df(spark, []))
    ).isEmpty()
