"""Tests for circulant MinHash and connected components against all-pairs Jaccard similarity."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries, shingles
from starcast.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_dedup(docs) -> Counter:
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                key: min_id if current_id == max_id else current_id
                for key, current_id in component_ids.items()
            }
    return Counter(
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in shingle_sets
    )


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for _, text in make_edge_case_documents()] + [
        "a",
        "A b",
        "a a a a a a a",
        "É é",
    ]
    actual_sets = shingles.shingle_sets(pa.array(texts), 5)
    assert list(map(len, actual_sets)) == [len(shingle_set(text)) for text in texts]


def test_band_collision_rate_matches_independent_permutations():
    rng = np.random.default_rng(1)
    hash_pools = rng.integers(2**63, size=(300, 80), dtype=np.uint64)
    left_signatures, right_signatures = (
        np.stack([shingles.minhash_signature(pool[subset], 128) for pool in hash_pools])
        for subset in (slice(70), slice(10, 80))
    )
    assert (left_signatures == right_signatures).mean() == pytest.approx(0.75, abs=0.01)
    collisions = shingles.band_keys(left_signatures, 32) == shingles.band_keys(
        right_signatures, 32
    )
    assert (
        collisions.mean() == pytest.approx(0.75**4, abs=0.02)
        and collisions.any(axis=1).all()
    )


def test_threshold_is_exact_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    spans = [(0, 104), (0, 79), (0, 61), (110, 189), (110, 170)]
    docs = [(i, " ".join(words[start:end])) for i, (start, end) in enumerate(spans)]
    docs += [
        (5, "Two\tWORDS"),
        (6, " two words\n"),
        (7, "É"),
        (8, "é"),
        (9, ""),
        (10, ""),
    ]
    components_df = find_near_duplicates(make_parquet_df(spark, docs))
    assert collect_multiset(components_df) == brute_force_near_dedup(docs)
    component_ids = [
        row.component_id for row in components_df.orderBy("doc_id").collect()
    ]
    assert component_ids == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9, 10]


def test_finds_all_duplicates_when_buckets_exceed_block_size(spark, either_join):
    """Cover clusters with and without their original, a shared passage and many exact duplicates."""
    rng = random.Random(2)
    original = generate_text("original", 120)
    omitted_original = generate_text("lost", 120)
    passage = generate_text("passage", 90)
    texts = [original] + [generate_text("copy", 50)] * 150
    texts += [
        replace_words(original, rng.sample(range(120), rng.randint(1, 6)), i)
        for i in range(90)
    ]
    texts += [
        replace_words(omitted_original, rng.sample(range(5, 120, 10), 3))
        for _ in range(40)
    ]
    texts += [f"{passage} {generate_text(i // 2, 25)} {i}" for i in range(80)]
    docs = list(zip(rng.sample(range(10**6), len(texts)), texts))
    components_df = find_near_duplicates(
        make_parquet_df(spark, docs), MinHashConfig(block_nodes=4)
    )
    assert collect_multiset(components_df) == brute_force_near_dedup(docs)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_dedup(docs)


def test_keeps_one_row_per_component_with_edge_case_rows(spark):
    long_near_duplicate = (9999, dict(make_edge_case_documents())[9006] + " end")
    doc_with_id = (8, generate_text("no id", 40))
    docs_df = make_parquet_df(
        spark, [*make_edge_case_documents(), long_near_duplicate, doc_with_id]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {*make_edge_case_documents(), doc_with_id} - {(None, doc_with_id[1])}
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_parquet_df(spark, [])).isEmpty()
