"""Tests for parsing raw dump lines. The corrupted lines here are synthetic."""

import pytest

from plotlex.errors import MalformedInputError
from plotlex.functions.text import PUNCTUATION
from plotlex.sources import dump
from tests.compare import collect_rows
from tests.files import read_output_lines

# (input line, expected row when only whitespace delimits the id, expected row when punctuation
# also does). None means the line is malformed.
PLOT_LINE_CASES = [
    ("007 a", (7, "a"), (7, "a")),
    ("+7\ta\tb ", (7, "a\tb "), (7, "a\tb ")),
    ("  -5 x", (-5, "x"), (5, "x")),
    ("12.5 x", None, (12, "5 x")),
    ("7,a", None, (7, "a")),
    ("7", (7, ""), (7, "")),
    ("2147483648 😀\u2028b", (2**31, "😀\u2028b"), (2**31, "😀\u2028b")),
    ("9223372036854775808 a", None, None),
    ("7\v a", None, None),
    ("7\u2028", None, None),
    ("٣ a", None, None),
    ("xx a b", None, None),
    ("", None, None),
]


@pytest.fixture
def lines(frame):
    return lambda *values: frame([(value,) for value in values], "line string")


@pytest.mark.parametrize(("separators", "column"), [("", 1), (PUNCTUATION, 2)])
def test_plot_lines_are_parsed_or_marked_malformed(lines, separators, column):
    parsed = dump.parse_plots(lines(*[case[0] for case in PLOT_LINE_CASES]), separators)
    assert collect_rows(parsed.rows()) == [
        case[column] for case in PLOT_LINE_CASES if case[column]
    ]
    assert collect_rows(parsed.malformed()) == [
        case[:1] for case in PLOT_LINE_CASES if not case[column]
    ]


def test_strict_read_fails_even_if_id_column_is_not_selected(lines):
    with pytest.raises(Exception, match="malformed line: xx b"):
        dump.parse_plots(lines("1 a", "xx b")).rows_or_fail().select("text").count()


def test_quarantine_counts_and_writes_malformed_lines(lines, tmp_path):
    parsed = dump.parse_plots(lines("1 a", "xx b", "", "2"))
    assert parsed.quarantine(str(tmp_path / "bad")) == dump.LineCounts(
        read=4, malformed=2
    )
    assert sorted(read_output_lines(tmp_path / "bad")) == ["", "xx b"]
    with pytest.raises(MalformedInputError, match="2 malformed lines"):
        parsed.quarantine(str(tmp_path / "bad"), strict=True)


def test_trailing_empty_fields_are_ignored(lines):
    parsed = dump.parse_tsv(
        lines("1\tm", "2\tm\t\t", "3\tm\t\tx", '\t\t"a'), dump.TITLE_FIELDS
    )
    assert collect_rows(parsed.rows()) == [("3", ""), ("", '"a')]
    assert collect_rows(parsed.malformed()) == [("1\tm",), ("2\tm\t\t",)]


def test_movie_fields_are_typed_or_null(lines):
    valid_line = '1\tk\tT\t1999-07\t0012\t90.5\t{}\t{"b": "Z", "a": "F\\u00e9e"}\t{"g": "\\"x\\""}'
    invalid_line = "2\tk\tT\t07/99\t-1\t1e3\t{'a': 'b'}\t{\"a\": 1}\t{\"a\": "
    assert collect_rows(
        dump.parse_movies(lines(valid_line, invalid_line, "3\tk\tT")).rows()
    ) == [
        ("1", "T", 1999, 12, 90.5, [], ["Fée", "Z"], ['"x"']),
        ("2", "T", *[None] * 6),
        ("3", "T", *[None] * 6),
    ]


def test_very_long_json_field_is_parsed(lines):
    members = ", ".join(f'"k{i}": "\\u00e9{i}"' for i in range(20_000))
    [movie] = dump.parse_movies(lines(f"1\tk\tT\t\t\t\t{{{members}}}")).rows().collect()
    assert len(movie.languages) == 20_000


def test_character_fields_are_typed_or_null(lines):
    valid_line = "1\tk\t\tHero\t1950-01-02\tF\t1.70\t\tAnn\t-3\t\t\ta:1"
    invalid_line = "2\tk\t\t\t50\t\ttall\t\t\tn/a"
    assert collect_rows(
        dump.parse_characters(lines(valid_line, invalid_line)).rows()
    ) == [
        ("1", "Ann", "Hero", "F", "a:1", 1950, 1.7, -3),
        ("2", "", *[None] * 6),
    ]
