"""Detect credentials in text by regex patterns and entropy. All steps are Spark expressions.

Each row is scanned independently, so the scan needs no shuffle and is unaffected by key skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import integer_array
from starcast.llm.corpus import spread, text_or_empty
from starcast.llm.expressions import let, regex_matches_with_offsets, index_range

ENTROPY_KIND = "entropy"

# Fixed-point scale for sums of count * log2(count), so the sliding window accumulates no error.
_UNITS_PER_BIT = 2**30


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for one `kind` of secret.

    The full match of `pattern` is reported if capture `group` has `least` or more characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags runs of `alphabet` if any `window` reaches `bits` per character.

    Keys from smaller alphabets have lower entropy, so a run is also flagged if one of the
    `narrower` classes flags a substring of it. That substring must contain a digit, because
    ordinary names also reach the lower thresholds.
    """

    alphabet: str
    window: int
    bits: float
    narrower: tuple["CharacterClass", ...] = ()


# Assignments to credential keywords, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Base32, lowercase alphanumeric, and base62. Nearly all random windows of each reach its threshold.
KEY_CHARACTER_CLASSES = (
    CharacterClass(ascii_uppercase + "234567", window=16, bits=3.1),
    CharacterClass(ascii_lowercase + digits, window=16, bits=3.15),
    CharacterClass(ascii_letters + digits, window=16, bits=3.4),
)

# Hexadecimal digits, and both base64 alphabets. Random windows average 3.4 and 4.0 bits.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, window=20, bits=3.0),
    CharacterClass(
        ascii_letters + digits + "+/_-",
        window=20,
        bits=3.8,
        narrower=KEY_CHARACTER_CLASSES,
    ),
)

# Common false positives: numbers, single-case words and paths, identifiers made of words, UUIDs,
# placeholders, and sequential characters.
ALLOWLIST_PATTERNS = (
    r"^[0-9+/_-]+$",
    r"^[A-Z]?[a-z+/_-]+$|^[A-Z+/_-]+$",
    r"^(?:[A-Za-z][a-z]{2,}+|(?:[0-9]++|[a-z]++|[A-Z]++)(?![A-Za-z0-9])|[/_-])++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme|redacted|xxxxxx)",
    r"(?i:abcdefgh|01234567)",
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` (`kind`, `start`, `end`) in its full text.

    Offsets are zero-based code points, with an exclusive end. Each rule yields its leftmost,
    non-overlapping matches, excluding those that are too short. Each maximal run of a character
    class with a window of high Shannon entropy adds a span of kind "entropy", unless one of the
    `allowed` patterns is found in the run. The allowlist never suppresses matches of `rules`. Spans
    may overlap, and are ordered by start, then by kind with `rules` first, then by end.

    A null or empty text has no spans. Every row is scanned independently, including duplicates and
    rows without an id. Other columns are ignored, and empty input yields empty output.
    """
    text = F.col("text")
    span_arrays = [_pattern_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    span_arrays += [
        _entropy_spans(text, char_class, allowed, len(rules)) for char_class in classes
    ]
    kinds = F.lit([*(rule.kind for rule in rules), ENTROPY_KIND])

    def deduplicate_and_label(spans: Column) -> Column:
        distinct = F.filter(
            spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
        )
        return F.transform(
            distinct,
            lambda span: F.struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    texts = spread(docs).select("doc_id", text_or_empty().alias("text"))
    return texts.select(
        "doc_id",
        let(F.sort_array(F.concat(*span_arrays)), deduplicate_and_label).alias("spans"),
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of a run.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Each step of
    the window changes two counts, so only their terms of the sum are updated.
    """
    width = char_class.window
    terms = [round(c * math.log2(c or 1) * _UNITS_PER_BIT) for c in range(width + 2)]
    term_deltas = integer_array(
        after - before for before, after in zip(terms, terms[1:])
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[position]
            outgoing = F.coalesce(F.get(symbols, position - width), F.lit(-1))
            decrement = F.coalesce(
                F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0)
            )
            delta = F.when(incoming == outgoing, 0).otherwise(
                term_deltas[counts[incoming]] - decrement
            )
            total = acc["total"] + delta
            new_counts = F.transform(
                counts,
                lambda c, i: c
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            is_full = position >= width - 1
            return make_state(
                new_counts, total, F.least(acc["lowest"], F.when(is_full, total))
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        return F.aggregate(index_range(F.size(symbols)), initial_state, slide_window)[
            "lowest"
        ]

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(run, ""), lambda character: F.position(character, alphabet) - 1
    )
    return math.log2(width) - let(symbols, find_min_total) / (width * _UNITS_PER_BIT)


def _pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.least
        )

    matches = F.filter(regex_matches_with_offsets(text, rule.pattern), is_long_enough)
    return F.transform(
        matches, lambda match: _make_span(rank, match["value"], match["end"])
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str], rank: int
) -> Column:
    runs = regex_matches_with_offsets(text, _run_pattern(char_class))
    candidates = F.filter(
        runs, lambda run: _is_secret_candidate(run["value"], char_class, allowed)
    )
    return F.transform(
        candidates, lambda run: _make_span(rank, run["value"], run["end"])
    )


def _is_secret_candidate(
    run: Column, char_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    def has_candidate_substring(narrower: CharacterClass) -> Column:
        substrings = F.regexp_extract_all(run, F.lit(_run_pattern(narrower)), 0)
        return F.exists(
            substrings,
            lambda s: s.rlike("[0-9]") & _is_secret_candidate(s, narrower, allowed),
        )

    is_allowed = run.rlike("|".join(allowed)) if allowed else F.lit(False)
    is_high_entropy = max_window_entropy(run, char_class) >= char_class.bits
    for narrower in char_class.narrower:
        is_high_entropy |= has_candidate_substring(narrower)
    return ~is_allowed & is_high_entropy


def _run_pattern(char_class: CharacterClass) -> str:
    min_length = min(c.window for c in (char_class, *char_class.narrower))
    return f"[{_escape_alphabet(char_class.alphabet)}]{{{min_length},}}"


def _make_span(rank: int, secret: Column, end: Column) -> Column:
    start = end - F.length(secret)
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))


def _escape_alphabet(alphabet: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in alphabet)
