"""Parsers for the fields of raw text lines. Malformed fields become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotlex.functions.text import WHITESPACE, escape_char_class

# Strict JSON: Spark's own parser would also accept numbers, single quotes and trailing text.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER_PATTERN = rf" *{_JSON_STRING_PATTERN} *: *{_JSON_STRING_PATTERN} *"
_JSON_STRING_MAP_PATTERN = (
    rf" *\{{(?:{_JSON_MEMBER_PATTERN}(?:,{_JSON_MEMBER_PATTERN})*+| *)\}} *"
)


def parse_leading_id(line: Column | str, separators: str = "") -> Column:
    """Parse a line's first token as a bigint, or return null if it is not a signed ASCII integer.

    ``separators`` are treated as whitespace. If they include a hyphen, ``-7`` parses as id 7.
    """
    delimiter = f"[{escape_char_class(WHITESPACE + separators)}]"
    digits = F.regexp_extract(
        line, rf"\A{delimiter}*+([+-]?[0-9]++)(?:{delimiter}|\z)", 1
    )
    return digits.try_cast("bigint")


def strip_first_token(line: Column | str, separators: str = "") -> Column:
    """Remove the first token and its surrounding delimiters, leaving the rest unchanged."""
    delimiters = escape_char_class(WHITESPACE + separators)
    prefix = F.regexp_extract(
        line, rf"\A[{delimiters}]*+[^{delimiters}]*+[{delimiters}]*+", 0
    )
    return F.substr(line, F.length(prefix) + 1)


def split_tab_fields(line: Column | str) -> Column:
    """Split on tabs without quoting or trimming. Trailing empty fields are dropped."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t")


def matches_pattern(field: Column, pattern: str) -> Column:
    """Return whether the entire field matches a regular expression."""
    return field.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return F.nullif(field, F.lit(""))


def parse_year(field: Column) -> Column:
    """Extract the year from a date formatted as YYYY, YYYY-MM or YYYY-MM-DD."""
    is_date = matches_pattern(field, r"[0-9]{4}(?:-[0-9]{2}){0,2}")
    return F.when(is_date, F.substring(field, 1, 4)).cast("int")


def amount(field: Column) -> Column:
    """Parse an unsigned integer of up to 18 digits as a bigint."""
    return F.when(matches_pattern(field, r"[0-9]{1,18}"), field).cast("bigint")


def parse_signed_int(field: Column) -> Column:
    """Parse an int of up to 9 digits, with an optional minus sign."""
    return F.when(matches_pattern(field, r"-?[0-9]{1,9}"), field).cast("int")


def parse_unsigned_decimal(field: Column) -> Column:
    """Parse an unsigned decimal number without an exponent as a double."""
    return F.when(matches_pattern(field, r"[0-9]+(?:\.[0-9]+)?"), field).cast("double")


def parse_json_values(field: Column) -> Column:
    """Parse a JSON object of strings and return its sorted values."""
    valid_json = F.when(matches_pattern(field, _JSON_STRING_MAP_PATTERN), field)
    return F.sort_array(F.map_values(F.from_json(valid_json, "map<string,string>")))
