"""Detect license texts and notices in documents using patience alignment.

Templates are serialised with each task, so texts are scanned map-side without a shuffle.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import map_arrow_columns
from starcast.llm.corpus import spread, text_or_empty
from starcast.llm.license_templates import TEMPLATES, LicenseTemplate

MIN_COVERAGE = 0.75

# Maximum length of an aligned passage, as a multiple of its template's length.
_WINDOW_LENGTH_FACTOR = 1.5
# Number of words after an opening that may match the rest of the license by chance.
_CHANCE_MATCH_WORDS = 3
_WORD = re.compile(r"[Gg][Pp][Ll](?=[Vv]\d)|[^\W\d_]+|\d+(?:\.\d+)*")
# Spellings that notices use interchangeably.
_WORD_ALIASES = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "v": "version",
    "https": "http",
    **{f"{major}.0": str(major) for major in range(10)},
}
_MATCHES_SCHEMA = "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


class _CompiledTemplate(NamedTuple):
    license: str
    words: list[str]
    counts: Counter
    key: frozenset[str]
    needed: int
    rest: list[str]


class _Alignment(NamedTuple):
    license: str
    aligned: int
    coverage: float
    first: int
    last: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses` and all `matches` in text order.

    Each match has a `license`, `start` and `end` offsets in code points, and a `coverage`: the
    fraction of the full template's words that align, ignoring case and punctuation. A match requires
    all keywords and at least `min_coverage` of the template, or of its opening if it has one. A copy
    missing its disclaimer is therefore still detected, with lower coverage. Among overlapping
    matches, the one with the most aligned words is kept. Ties are broken by higher coverage, shorter
    span, earlier position and then license name.

    Null or empty text has no matches. Rows are scanned independently, including duplicates and rows
    with a null ID. Other columns are ignored, and empty input produces empty output.
    """
    compiled_templates = [
        _compile_template(template, min_coverage) for template in templates
    ]

    def match_batch(batch: pa.Array):
        return [
            [_match_licenses(text, compiled_templates) for text in batch.to_pylist()]
        ]

    texts = spread(docs).select("doc_id", text_or_empty().alias("text"))
    licenses = F.sort_array(F.array_distinct("matches.license")).alias("licenses")
    return map_arrow_columns(texts, ["text"], _MATCHES_SCHEMA, match_batch).select(
        "doc_id", licenses, "matches"
    )


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return (text, template) index pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence
    is kept. The gaps between anchors are aligned the same way, since more words are unique within a
    gap. If a gap has no anchors, matching words at its ends are paired, which may expose new ones.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        template_index = _unique_positions(template, template_gap)
        anchors = [
            (i, template_index[w])
            for w, i in _unique_positions(text, text_gap).items()
            if w in template_index
        ]
        ends = (
            sorted({(text_gap[0], template_gap[0]), (text_gap[-1], template_gap[-1])})
            if text_gap and template_gap
            else []
        )
        matching_ends = [(i, j) for i, j in ends if text[i] == template[j]]
        if new_pairs := _longest_increasing_subsequence(anchors) or matching_ends[:1]:
            pairs += new_pairs
            bounds = [
                (text_gap.start - 1, template_gap.start - 1),
                *new_pairs,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in zip(bounds, bounds[1:])
                if next_i > i + 1 and next_j > j + 1
            ]
    return sorted(pairs)


def _unique_positions(words: Sequence[str], indices: range) -> dict[str, int]:
    positions = {}
    for i in indices:
        positions[words[i]] = None if words[i] in positions else i
    return {word: i for word, i in positions.items() if i is not None}


def _longest_increasing_subsequence(
    anchors: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of anchors with increasing template positions.

    Uses patience sorting. The anchors must be in text order.
    """
    pile_tops, chains = [], []
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1])
        pile_tops[pile : pile + 1] = [anchor[1]]
        chains[pile : pile + 1] = [(anchor, chains[pile - 1] if pile else None)]
    subsequence = []
    link = chains[-1] if chains else None
    while link:
        anchor, link = link
        subsequence.append(anchor)
    return subsequence[::-1]


def _normalise_word(word: str) -> str:
    word = word.lower()
    return _WORD_ALIASES.get(word, word)


def _compile_template(
    template: LicenseTemplate, min_coverage: float
) -> _CompiledTemplate:
    all_words, keywords, opening = (
        list(map(_normalise_word, _WORD.findall(text))) for text in template[1:]
    )
    words = opening or all_words
    rest = all_words[len(words) :]
    min_aligned = max(1, math.ceil(min_coverage * len(words)))
    return _CompiledTemplate(
        template.license, words, Counter(words), frozenset(keywords), min_aligned, rest
    )


def _match_licenses(text: str, templates: Sequence[_CompiledTemplate]) -> list[tuple]:
    raw_words = _WORD.findall(text)
    vocabulary = set(" ".join(raw_words).lower().split())
    vocabulary.update(_WORD_ALIASES[word] for word in _WORD_ALIASES.keys() & vocabulary)
    candidates = [template for template in templates if template.key <= vocabulary]
    if not candidates:
        return []
    words = list(map(_normalise_word, raw_words))
    alignments = {
        alignment
        for template in candidates
        for alignment in _find_alignments(words, template)
    }
    spans = [match.span() for match in _WORD.finditer(text)] if alignments else []
    return [
        (
            alignment.license,
            alignment.coverage,
            spans[alignment.first][0],
            spans[alignment.last][1],
        )
        for alignment in _remove_overlaps(alignments, len(words))
    ]


def _find_alignments(
    words: list[str], template: _CompiledTemplate
) -> Iterator[_Alignment]:
    extension_cache = {}
    for window in _candidate_windows(words, template):
        pairs = patience_alignment(words[window], template.words)
        if len(pairs) >= template.needed and template.key <= {
            template.words[j] for _, j in pairs
        }:
            first = window.start + pairs[0][0]
            last = window.start + pairs[-1][0]
            if last not in extension_cache:
                extension_cache[last] = _extend_alignment(words, last, template.rest)
            n_extended, last = extension_cache[last]
            n_aligned = len(pairs) + n_extended
            coverage = n_aligned / (len(template.words) + len(template.rest))
            yield _Alignment(template.license, n_aligned, coverage, first, last)


def _extend_alignment(words: list[str], last: int, rest: list[str]) -> tuple[int, int]:
    """Align the `rest` of a license with the words after its opening, which ends at index `last`.

    Return the number of additional aligned words and the new last index. The extension ends where
    aligned words outnumber unaligned words by the largest margin, which excludes unrelated text.
    """
    following_words = words[
        last + 1 : last + 1 + math.ceil(_WINDOW_LENGTH_FACTOR * len(rest))
    ]
    best_score = _CHANCE_MATCH_WORDS
    best_extension = (0, last)
    for n_aligned, (i, _) in enumerate(patience_alignment(following_words, rest), 1):
        if (score := 2 * n_aligned - (i + 1)) > best_score:
            best_score = score
            best_extension = (n_aligned, last + 1 + i)
    return best_extension


def _candidate_windows(
    words: list[str], template: _CompiledTemplate
) -> Iterator[slice]:
    """Yield windows that start with a template word and contain enough of them, in any order.

    No other window can reach the minimum coverage. Aligning within a window lets words that recur
    elsewhere in a long text still serve as anchors.
    """
    width = math.ceil(_WINDOW_LENGTH_FACTOR * len(template.words))
    positions = [i for i, word in enumerate(words) if word in template.counts]
    window_counts, overlap, end = Counter(), 0, 0
    for start in positions:
        while end < len(positions) and positions[end] < start + width:
            next_word = words[positions[end]]
            window_counts[next_word] += 1
            overlap += window_counts[next_word] <= template.counts[next_word]
            end += 1
        if overlap >= template.needed and all(
            window_counts[word] for word in template.key
        ):
            yield slice(start, positions[end - 1] + 1)
        overlap -= window_counts[words[start]] <= template.counts[words[start]]
        window_counts[words[start]] -= 1


def _remove_overlaps(alignments: set[_Alignment], word_count: int) -> list[_Alignment]:
    def priority_key(match: _Alignment) -> tuple:
        return (
            -match.aligned,
            -match.coverage,
            match.last - match.first,
            match.first,
            match.license,
        )

    covered, selected = bytearray(word_count), []
    for match in sorted(alignments, key=priority_key):
        if not any(covered[match.first : match.last + 1]):
            covered[match.first : match.last + 1] = b"\1" * (
                match.last + 1 - match.first
            )
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
