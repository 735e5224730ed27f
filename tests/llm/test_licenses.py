"""Tests for patience alignment and the license detection built on it."""

from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.license_templates import TEMPLATES
from starcast.llm.licenses import find_licenses, patience_alignment
from tests.llm.support import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import get_physical_plan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def longest_common_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if word == candidate else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def collect_license_matches(spark, *texts: str) -> list[list]:
    matches_df = find_licenses(make_parquet_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [row.matches for row in matches_df.collect()]


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_is_common_subsequence(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)


@given(st.permutations("abcdefghij"), st.permutations("abcdefghkl"))
def test_alignment_is_optimal_for_unique_words(text, template):
    assert len(patience_alignment(text, template)) == longest_common_length(
        text, template
    )


def test_aligns_words_unique_only_within_a_gap():
    assert patience_alignment("x the y A z the w".split(), "the A the".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_each_template_matches_only_its_own_license(spark):
    matches_per_doc = collect_license_matches(
        spark,
        *(
            f"{generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
            for template in TEMPLATES
        ),
    )
    assert [[match[:2] for match in matches] for matches in matches_per_doc] == [
        [(template.license, 1.0)] for template in TEMPLATES
    ]


def test_light_edits_reduce_coverage_and_heavy_edits_prevent_match(spark):
    mit_text = " ".join(TEMPLATES[0].text.split())
    reordered_text = " ".join(sorted(mit_text.split()))
    light_edit_matches, heavy_edit_matches, reordered_matches = collect_license_matches(
        spark,
        replace_words(mit_text, (3, 20, 60)),
        replace_words(mit_text, range(0, 70, 2)),
        reordered_text,
    )
    assert (
        light_edit_matches[0].license == "MIT"
        and 0.9 < light_edit_matches[0].coverage < 1
    )
    assert heavy_edit_matches == reordered_matches == []


def test_span_and_coverage_use_full_license_text(spark):
    endings = {
        "MIT": "DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "BSD-2-Clause": "SUCH DAMAGE",
        "BSD-3-Clause": "SUCH DAMAGE",
        "Unlicense": "unlicense.org",
        "GPL-3.0": "gnu.org/licenses",
    }
    texts = [
        " ".join(next(t.text for t in TEMPLATES if t.license == n).split())
        for n in endings
    ]
    grant_clause = texts[0].partition(". THE SOFTWARE IS PROVIDED")[0]
    suffix = "The rest of this page is about a cat in the rain. All rights reserved."
    *full_matches, (partial_match, notice_match) = collect_license_matches(
        spark, *(f"{text} {suffix}" for text in [*texts, grant_clause])
    )
    for (name, ending), text, (match, _) in zip(endings.items(), texts, full_matches):
        assert match[:3] == (name, 1.0, 0) and text[: match.end].endswith(ending)
    assert (partial_match.license, partial_match.end, notice_match.license) == (
        "MIT",
        len(grant_clause),
        "All-Rights-Reserved",
    )
    assert 0.4 < partial_match.coverage < 0.6


def test_locates_each_notice_at_end_of_long_text(spark):
    text = f"😀 {generate_text(1, 100_000)} all RIGHTS reserved, All rights reserved; Licenced under GPLv3"
    (matches,) = collect_license_matches(spark, text)
    assert [(match.license, text[match.start : match.end]) for match in matches] == [
        ("All-Rights-Reserved", "all RIGHTS reserved"),
        ("All-Rights-Reserved", "All rights reserved"),
        ("GPL-3.0", "Licenced under GPLv3"),
    ]


def test_detects_sample_notices_and_ignores_unrelated_documents(spark, sample_dir):
    licenses_by_id = dict(
        queries.license_matches(spark, sample_dir).drop("matches").collect()
    )
    for row in read_sample_rows("documents"):
        expected = {name for notice, name in NOTICES.items() if notice in row["text"]}
        assert expected <= set(licenses_by_id[row["doc_id"]])
        if (
            "licens" not in row["text"].lower()
            and "reserved" not in row["text"].lower()
        ):
            assert not licenses_by_id[row["doc_id"]]
    assert any(licenses_by_id.values())


def test_edge_case_rows_have_no_matches_and_plan_has_no_shuffle(spark):
    matches_df = find_licenses(make_parquet_df(spark, make_edge_case_documents()))
    assert [row.licenses for row in matches_df.collect()] == [[]] * len(
        make_edge_case_documents()
    )
    empty_df = find_licenses(make_parquet_df(spark, []))
    assert empty_df.isEmpty() and "Exchange" not in get_physical_plan(empty_df)
