"""JSON Lines parsing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    # Raise the length limit: a busy business's entire check-in list is a single string.
    "maxStringLen": str(2**31 - 1),
}
_SEAL = "line seal"
_SEAL_VALUE = "string(xxhash64(line))"
_LONGEST_DOUBLE = 25
_DOUBLE_AS_TEXT = r'\A(-?\d+\.\d+(E-?\d+)?|"-?Infinity")\z'


def parse_lines(lines: DataFrame, field_types: Mapping[str, str] | None) -> DataFrame:
    """Parse each `line` into a `document` column, which is null for malformed lines.

    The document is a struct with the given `field_types`, or a map of all keys to variants if
    `field_types` is None. A line is valid only if it contains exactly one JSON object. A field that
    cannot be parsed as its type is null. Select from the result with `with_pushdown_barrier` before
    filtering it.
    """
    sentinel_checks = (
        f"string(parsed.elements[{index}]['{_SEAL}']) = {_SEAL_VALUE}"
        for index in (0, 2)
    )
    is_single_value = F.expr(
        " AND ".join(["size(parsed.elements) = 3", *sentinel_checks])
    )
    # Spark returns partial results after both type mismatches and syntax errors inside a value.
    # Re-parsing the few corrupt records with no data fields distinguishes the two cases.
    is_well_formed = F.isnull("parsed.fault") | F.isnull(_parse_as_element({})["fault"])
    return (
        lines.withColumn("parsed", _parse_as_element(field_types))
        .withColumn(
            "document",
            F.when(is_single_value & is_well_formed, F.expr("parsed.elements[1]")),
        )
        .drop("parsed")
    )


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap named columns in a generator so downstream filters and joins do not re-evaluate them.

    Catalyst inlines a projection's expressions into each filter it pushes down, which would repeat
    parsing or regex evaluation for every row. It does not push predicates into a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def restore_number_literal(key: str, value: str, is_number: str) -> str:
    """Build SQL that restores the parsed string `value` to its original literal at `key` in `line`.

    Spark parses JSON numbers with a fraction or exponent as doubles, which reformats `1.50` and
    loses precision. Potentially affected values are looked up in the raw line. If `is_number` is
    true, scientific notation is expanded to plain notation.
    """
    escaped_key = rf"regexp_replace({key}, r'\p{{Punct}}', r'\\$0')"
    pattern = rf"""concat('"', {escaped_key}, r'"\s*:\s*(-?\d[\d.eE+-]*)')"""
    matches_value = (
        f"""token -> string(try_cast(token AS double)) = replace({value}, '"')"""
    )
    tokens = f"filter(regexp_extract_all(line, {pattern}), {matches_value})"
    literals = f"transform({tokens}, token -> if({is_number}, {to_plain_notation('token')}, token))"
    is_double = f"octet_length({value}) <= {_LONGEST_DOUBLE} AND {value} RLIKE r'{_DOUBLE_AS_TEXT}'"
    return f"coalesce(if({is_double}, get({literals}, 0), NULL), {value})"


def may_be_reformatted(text_exprs: Iterable[str], number_exprs: Iterable[str]) -> str:
    """Build a cheap SQL check on parsed values that lets most rows skip `restore_number_literal`.

    A number only needs restoring if it has an exponent or its double could round differently.
    """
    short_text_args = "".join(
        f", if(octet_length({expr}) <= {_LONGEST_DOUBLE}, {expr}, '')"
        for expr in text_exprs
    )
    number_args = "".join(f", {expr}" for expr in number_exprs)
    return rf"""concat_ws(' '{short_text_args}) RLIKE '[."]'
               OR concat_ws(' '{number_args}) RLIKE r'E|\.5\b|\S{{16}}'"""


def to_plain_notation(text: str) -> str:
    """Build SQL that expands scientific notation such as `-1.5E3` to 18 decimal places."""
    decimal_text = f"try_cast(try_cast({text} AS decimal(38, 18)) AS string)"
    return f"coalesce(if({text} ILIKE '%e%', {decimal_text}, NULL), {text})"


def _parse_as_element(field_types: Mapping[str, str] | None) -> Column:
    """Parse `line` as an array element between two sentinels, so trailing text is not ignored.

    Each sentinel holds the line's hash, so a line cannot close the array and forge its own.
    """
    fields = ", ".join(
        f"`{key}`: {type_}" for key, type_ in (field_types or {}).items()
    )
    struct_type = f"struct<`{_SEAL}`: string{', ' if fields else ''}{fields}>"
    sentinel = f"""'{{"{_SEAL}":"', {_SEAL_VALUE}, '"}}'"""
    wrapped = F.expr(
        f"""concat('{{"elements":[', {sentinel}, ',', line, ',', {sentinel}, ']}}')"""
    )
    element_type = "map<string,variant>" if field_types is None else struct_type
    return F.from_json(
        wrapped, f"elements array<{element_type}>, fault string", _STRICT_JSON
    )
