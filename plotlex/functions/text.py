"""Text tokenization into pieces and words.

A *piece* is a whitespace-delimited token with no normalization. Total counts use pieces.
A *word* is also delimited by commas, periods and hyphens, and is lowercased. Rankings, indexes and
searches use words. For example, ``"Well-known U.S."`` has two pieces and four words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only delimiters between pieces. Vertical tab and no-break space are not included.
WHITESPACE = " \t\n\r\f"

# Additional delimiters between words. All other punctuation stays part of the word.
PUNCTUATION = ",.-"


def escape_char_class(characters: str) -> str:
    """Escape characters for use inside a regex character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


def replace_with_spaces(text: Column | str, characters: str) -> Column:
    """Replace each of the given characters with one space."""
    return F.regexp_replace(text, f"[{escape_char_class(characters)}]", " ")


def pieces(text: Column | str, separators: str = "") -> Column:
    """Split on whitespace and any extra ``separators`` into non-empty, unnormalized tokens."""
    return F.regexp_extract_all(
        text, F.lit(f"[^{escape_char_class(WHITESPACE + separators)}]+"), 0
    )


def piece_count(text: Column | str) -> Column:
    """Return the number of whitespace-delimited tokens as a bigint, or 0 for null text."""
    return F.coalesce(F.array_size(pieces(text)), F.lit(0)).cast("bigint")


def words(text: Column | str) -> Column:
    """Return the lowercased words of a text in order, or null for null text.

    Delimiters are replaced with spaces first, so each word is lowercased as it would be in
    isolation. This matters for context-sensitive letters such as the Greek final sigma.
    """
    space_delimited = replace_with_spaces(
        text, WHITESPACE.replace(" ", "") + PUNCTUATION
    )
    return F.array_remove(F.split(F.lower(space_delimited), " "), "")


def has_words(text: Column | str) -> Column:
    """Return whether a text contains any word, short-circuiting on the first match."""
    return F.regexp_like(
        text, F.lit(f"[^{escape_char_class(WHITESPACE + PUNCTUATION)}]")
    )


def slice_words(all_words: Column | str, first: Column, last: Column) -> Column:
    """Return words ``first`` to ``last`` (1-based, inclusive), clamped to the array bounds."""
    start = F.greatest(first, F.lit(1))
    return F.slice(all_words, start, F.greatest(last - start + 1, F.lit(0)))


def longest(candidates: Column | str) -> Column:
    """Return the longest word in an array. Long words are rare, so it is a selective join key."""
    by_length = F.transform(
        candidates, lambda word: F.struct(F.length(word), word.alias("word"))
    )
    return F.array_max(by_length)["word"]
