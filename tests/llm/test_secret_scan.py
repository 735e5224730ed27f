"""Tests for the secret scan against pure-Python regex and entropy reference implementations.

All credentials in this file are fake test data.
"""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from starcast.llm import queries, secret_scan
from tests.llm.support import (
    make_edge_case_documents,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import get_physical_plan

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp2LxV9mKd4TwR8sNb3YhG"


def brute_force(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    secrets_df = secret_scan.find_secrets(
        make_parquet_df(spark, enumerate(texts)), **options
    )
    return [list(map(tuple, row.spans)) for row in sorted(secrets_df.collect())]


def test_pattern_rules_match_brute_force(spark):
    fragments = "token Secret API_KEY apikey paſſwd = : ' \" AKIA 😀 é 0123abcd DEADBEEF42 x.y".split()
    rng = random.Random(1)
    texts = ["".join(rng.choices([*fragments, " ", "\n"], k=80)) for _ in range(400)]
    texts += [
        "token=secret: aaaaaaaaaaaaaaX",
        "token=" + "0f" * 8,
        "0f1e2d3c4b5a6978 " * 20_000,
    ]
    expected = list(map(brute_force, texts))
    assert collect_secret_spans(spark, texts, classes=()) == expected
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "characters", secret_scan.CHARACTER_CLASSES, ids=["hex", "base64"]
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    def compute_entropy(window: str) -> float:
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(2)
    tokens = [
        "".join(rng.choices(rng.sample(characters.alphabet, 1 + i % 20), k=20 + i % 50))
        for i in range(120)
    ]
    max_entropy = secret_scan.max_window_entropy(F.col("text"), characters)
    for token, actual in (
        make_parquet_df(spark, enumerate(tokens)).select("text", max_entropy).collect()
    ):
        expected = max(
            compute_entropy(token[i : i + 20]) for i in range(len(token) - 19)
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_detects_high_entropy_window_in_low_entropy_token(spark):
    padded_key = f"{'A' * 20_000}{RANDOM_KEY}{'A' * 300}"
    assert collect_secret_spans(
        spark, [f"😀 {RANDOM_KEY}.", padded_key, "A1" * 40]
    ) == [
        [("entropy", 2, 26)],
        [("entropy", 0, len(padded_key))],
        [],
    ]


def test_detects_short_and_small_alphabet_random_keys(spark):
    rng = random.Random(3)
    min_recall = {16: 0.85, 20: 0.95, 32: 0.98}
    alphabets = (
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
        ascii_letters + digits,
    )
    cases = [(alphabet, length) for alphabet in alphabets for length in min_recall]
    keys = [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in cases * 300
    ]
    scan_results = zip(cases * 300, collect_secret_spans(spark, keys))
    detection_counts = Counter(
        case for case, spans in scan_results if ("entropy", 0, case[1]) in spans
    )
    assert [
        case for case in cases if detection_counts[case] < 300 * min_recall[case[1]]
    ] == []
    assert collect_secret_spans(
        spark, ["getElementByIdOrNull", f"example_{RANDOM_KEY.lower()}"]
    ) == [[], []]


def test_allowlist_suppresses_only_entropy_spans(spark):
    allowlisted = [
        "thequickbrownfxjmpsvlazydg",
        "JumpingWizardsVexQuickFolk2",
        "9F3B7C1E-5A2D-48e6-b0c4-7d1f8a6e2b95",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert all(collect_secret_spans(spark, allowlisted, allowed=()))
    assert collect_secret_spans(spark, [*allowlisted, f"token={allowlisted[-1]}"]) == [
        []
    ] * 4 + [[("assign", 0, 37)]]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # Each case is (text with fake credentials, expected counts by kind, expected spans).
    cases = [
        ("password=" + "z" * 12, (1, 0, 0), "assign:0:21"),
        ("password=" + "z" * 11, (0, 0, 0), ""),
        (f"😀 'Api_Key' : '{'0f' * 8}'", (1, 0, 1), "assign:3:31,hex:15:31"),
        ("secret=AKIA" + "Z" * 14, (1, 1, 0), "assign:0:25,access:7:25"),
        (f"{'0' * 15}apikey={'z' * 12}", (1, 0, 1), "hex:0:16,assign:15:34"),
        (f"token=z token={'z' * 12}", (1, 0, 0), "assign:8:26"),
        (None, (0, 0, 0), ""),
    ]
    docs_df = make_parquet_df(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for _, counts, spans in cases
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for document in read_sample_rows("documents"):
        row, spans = rows_by_id[document["doc_id"]], brute_force(document["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(span[0] for span in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_edge_case_rows_have_no_spans_and_plan_has_no_shuffle_or_udf(spark):
    secrets_df = secret_scan.find_secrets(
        make_parquet_df(spark, make_edge_case_documents())
    )
    assert [row.spans for row in secrets_df.collect()] == [[]] * len(
        make_edge_case_documents()
    )
    empty_df = secret_scan.find_secrets(make_parquet_df(spark, []))
    assert empty_df.isEmpty() and not re.search(
        "Exchange|Python|Arrow", get_physical_plan(empty_df)
    )
