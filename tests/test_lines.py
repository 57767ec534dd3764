"""Tests for reading and writing text lines and tables."""

import pytest
from pyspark.sql import functions as F

from plotlex.errors import MissingInputError, UnsafeOutputError
from plotlex.sources import lines, paths
from plotlex.sources.tables import write_table
from tests.compare import collect_rows, collect_sorted_rows
from tests.files import list_part_files, read_output_lines, write_file
from tests.test_plans import get_executed_plan


def test_fields_are_unquoted_and_nulls_are_written_as_empty(frame, tmp_path):
    df = frame([('"a', None, 1), ("b\\", "", None)], "x string, y string, n int")
    assert lines.write_lines(df, str(tmp_path), ["x"]) == 2
    assert read_output_lines(tmp_path) == ['"a\t\t1', "b\\\t\t"]


@pytest.mark.parametrize("single_file", [False, True])
def test_special_characters_round_trip(spark, frame, tmp_path, single_file):
    words = [
        "\ufeffmark",
        "\ufeff",
        '"',
        "\\",
        "a\vb",
        "\u00a0",
        "x\u2028y",
        "\u0085",
        "#",
        "\x00",
    ]
    counts_df = frame([(word, 2**40) for word in words], "word string, freq bigint")
    lines.write_lines(counts_df, str(tmp_path), single_file=single_file)
    assert collect_sorted_rows(
        lines.read_counts(spark, str(tmp_path))
    ) == collect_sorted_rows(counts_df)


@pytest.mark.parametrize(
    "line", ["cat", "cat\t", "cat\tx", "cat\t1.5", "cat\t1 ", "cat\t1\t2", ""]
)
def test_read_counts_fails_on_line_without_integer_count(spark, tmp_path, line):
    write_file(tmp_path / "part-0", ["dog\t2", line])
    with pytest.raises(Exception, match="but found"):
        lines.read_counts(spark, str(tmp_path)).select("word").collect()


@pytest.mark.parametrize("few_files", [1, paths.FEW_FILES])
def test_sort_order_is_preserved_across_part_files(
    large_scale, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(paths, "FEW_FILES", few_files)
    df = large_scale.range(1000)
    sort_order = [F.desc("id")]
    expected = [(n,) for n in reversed(range(1000))]
    output_dir = str(tmp_path / "text")
    lines.write_lines(df, output_dir, sort_order)
    assert len(list_part_files(output_dir)) > 1
    assert read_output_lines(output_dir) == [str(n) for (n,) in expected]
    assert (
        collect_rows(
            lines.read_records(large_scale, output_dir, "id bigint", sort_order)
        )
        == expected
    )
    assert (
        collect_rows(write_table(df, str(tmp_path / "table"), sort_order)) == expected
    )


def test_single_file_output_uses_distributed_sort(large_scale, tmp_path):
    df = large_scale.range(1000).select(F.format_string("%03d", "id").alias("line"))
    assert (
        lines.write_lines(df, str(tmp_path), [F.desc("line")], single_file=True) == 1000
    )
    assert len(list_part_files(tmp_path)) == 1
    assert read_output_lines(tmp_path) == [f"{n:03d}" for n in reversed(range(1000))]
    assert "Sort" not in get_executed_plan(
        lines._concat_sorted_partitions(df.orderBy("line"))
    )


@pytest.mark.parametrize("row", [("x\ny", "1"), ("x", "1\r"), ("p\tq", "2")])
def test_embedded_delimiters_are_rejected_except_tabs_in_last_field(
    frame, tmp_path, row
):
    df = frame([row, ("last", "may\thold tabs")], "a string, b string")
    assert collect_rows(df.filter(~lines.is_line_serializable(df))) == [row]
    with pytest.raises(Exception, match="would break its line"):
        lines.write_lines(df, str(tmp_path))


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    write_file(tmp_path / "part-0", [str(n) for n in range(1, 101)])
    write_file(tmp_path / "part-1", [str(n) for n in range(101, 2001)])
    numbered_df = lines.read_numbered_lines(session, str(tmp_path))
    assert collect_sorted_rows(numbered_df) == [(n, str(n)) for n in range(1, 2001)]


def test_existing_output_is_overwritten(spark, tmp_path):
    write_file(tmp_path / "part-r-00000", ["old"])
    write_file(tmp_path / "_temporary" / "attempt", ["left by a stopped run"])
    lines.write_lines(spark.range(1), str(tmp_path), single_file=True)
    assert read_output_lines(tmp_path) == ["0"]
    assert not (tmp_path / "_temporary").exists()


@pytest.mark.parametrize(
    "output", ["", "in put", "in put/part-b", "other/../in put/", "link"]
)
def test_output_path_overlapping_input_is_rejected(spark, tmp_path, output):
    for name in "abc":
        write_file(tmp_path / "in put" / f"part-{name}", [name])
    write_file(tmp_path / "_SUCCESS", [])
    (tmp_path / "link").symlink_to(tmp_path / "in put")
    df = lines.read_lines(spark, str(tmp_path / "in put"))
    for write in (lines.write_lines, write_table):
        with pytest.raises(UnsafeOutputError):
            write(df, f"file://{tmp_path}/{output}")
    assert df.count() == 3


@pytest.mark.parametrize(
    "names",
    [
        ["notes.txt"],
        ["part-list.txt"],
        ["part-list.txt", "sub/thesis.txt"],
        ["part-0", "notes.txt"],
    ],
)
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, names):
    for name in names:
        write_file(tmp_path / name, ["keep"])
    for write in (lines.write_lines, write_table):
        with pytest.raises(UnsafeOutputError, match="not the output of a job"):
            write(spark.range(1), str(tmp_path))
    assert all((tmp_path / name).exists() for name in names)


def test_sibling_path_with_shared_prefix_does_not_overlap(spark, tmp_path):
    write_file(tmp_path / "data-2" / "a.txt", ["a"])
    lines.write_lines(
        lines.read_lines(spark, str(tmp_path / "data-2")), str(tmp_path / "data")
    )
    assert read_output_lines(tmp_path / "data") == ["a"]


def test_stop_list_is_required_and_deduplicated_without_normalization(spark, tmp_path):
    path = str(tmp_path / "stop.txt")
    with pytest.raises(MissingInputError):
        lines.read_stop_words(spark, path)
    write_file(path, ["the", "the", "Cat", "day ", ""])
    assert collect_sorted_rows(lines.read_stop_words(spark, path)) == [
        ("",),
        ("Cat",),
        ("day ",),
        ("the",),
    ]
