"""Expressions for parsing lists, placeholders and objects that the feeds encode as strings."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.values import flag, matches

# One `key: flag` entry of a flag group. Possessive quantifiers avoid JVM stack overflow on long groups.
_QUOTED_KEY = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_FLAG_ENTRY = (
    rf"\s*u?(?<key>{_QUOTED_KEY})\s*:\s*"
    r"""(?:u(?=['"]))?(?<quote>['"]?)(?<word>(?i:true|false)|None|null)\k<quote>\s*"""
)
_FLAG_GROUP = rf"\s*\{{(?:{_FLAG_ENTRY}(?:,(?!\s*\}})|(?=\}})))*+\s*\}}\s*"


def nullify_placeholder(text: Column, placeholder: str) -> Column:
    """Replace exact matches of a feed's missing-value placeholder with null."""
    return F.when(text != placeholder, text)


def pieces(text: Column, separator: str = ",") -> Column:
    """Split on a literal separator, preserving empty elements and surrounding whitespace."""
    return F.split(text, re.escape(separator))


def flag_group(text: Column) -> Column:
    """Read text such as `{'lot': True, u'valet': None}`, or its JSON spelling, as a map.

    The map's values are booleans, null for `None`. Text that is not a complete object of flags
    gives a null map.
    """
    json_text = F.regexp_replace(text, _FLAG_ENTRY, '${key}:"${word}"')
    raw_flags = F.when(
        matches(text, _FLAG_GROUP), F.from_json(json_text, "map<string,string>")
    )
    return F.transform_values(raw_flags, lambda _, value: flag(value))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of the full text, a compact key for shuffles and state."""
    return F.unhex(F.sha2(text, 256))


def contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Whether the text holds one of the words, a word being a run of ASCII letters in any case."""
    if not words or not all(word.isascii() and word.isalpha() for word in words):
        raise ValueError(f"expected one or more words of ASCII letters, got {words!r}")
    pattern = f"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])"
    # Prefilter by substring: it is several times faster than the regex and rules out most rows.
    has_substring = reduce(
        or_, (F.lower(text).contains(word.lower()) for word in words)
    )
    return F.coalesce(has_substring & text.rlike(pattern), F.lit(False))
