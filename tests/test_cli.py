"""Tests for the command-line interface."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import plotlex
from plotlex.cli import main
from tests import odd_tables
from tests.compare import collect_sorted_rows
from tests.files import EXPECTED_OUTPUTS, read_output_lines, make_dump, write_file


def read_json_stdout(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_each_job_has_a_command(spark, tmp_path, capsys, job):
    assert (
        main([job.replace("_", "-"), make_dump(tmp_path) + "/", "out", "--single-file"])
        == 0
    )
    assert read_output_lines(tmp_path / "out") == EXPECTED_OUTPUTS[job]
    assert read_json_stdout(capsys)[0]["lines_written"] == len(EXPECTED_OUTPUTS[job])


def test_index_options(spark, tmp_path):
    main(
        [
            "inverted-index",
            make_dump(tmp_path),
            "out",
            "--stop-list",
            "--block-width",
            "5",
        ]
    )
    assert read_output_lines(tmp_path / "out")[1:3] == ["1\t0\t2,1", "cat\t2\t10,3"]


def test_validate_and_load(spark, tmp_path, capsys):
    base_dir = make_dump(tmp_path)
    assert main(["validate", base_dir, "suspects"]) == 0
    assert {
        "input_name": "character_lines",
        "verdict": "odd_id",
        "n_lines": 1,
    } in read_json_stdout(capsys)
    verdicts_df = spark.read.parquet(str(tmp_path / "suspects")).select("verdict")
    assert collect_sorted_rows(verdicts_df) == [("empty_value",), ("odd_id",)]
    assert main(["load", base_dir, "movies", "movie_lines"]) == 0
    assert read_json_stdout(capsys) == [{"rows_written": 3}]


def test_rank_counts(spark, tmp_path):
    write_file(tmp_path / "a" / "part-0", ["cat\t1", "dog\t2"])
    write_file(tmp_path / "b" / "part-0", ["cat\t4", "ant\t2"])
    main(["rank-counts", *[str(tmp_path / name) for name in ("out", "a", "b")]])
    assert read_output_lines(tmp_path / "out") == ["cat\t5", "ant\t2", "dog\t2"]


def test_stream_from_text_files(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "stream",
                "title-cast-join",
                make_dump(tmp_path),
                store_dir,
                "--export",
                export_dir,
            ]
        )
        == 0
    )
    rows = collect_sorted_rows(spark.read.parquet(export_dir).select("id", "joined"))
    assert ["\t".join(row) for row in rows] == EXPECTED_OUTPUTS["title_cast_join"]


def test_apply_edits_is_idempotent(spark, odd_dir, tmp_path):
    export_dirs = [str(tmp_path / name) for name in ("first", "second")]
    for export_dir in export_dirs:
        assert (
            main(
                [
                    "apply-edits",
                    odd_dir,
                    str(tmp_path / "store"),
                    "--export",
                    export_dir,
                ]
            )
            == 0
        )
    first, second = (
        collect_sorted_rows(spark.read.parquet(export_dir))
        for export_dir in export_dirs
    )
    assert first and first == second


def test_query_writes_output_without_overwriting_input_tables(spark, tmp_path):
    tables_dir = odd_tables.write_all_tables(tmp_path, odd_tables.ROWS)
    assert main(["query", "count_tokens", tables_dir, tables_dir]) == 1
    assert main(["query", "count_tokens", tables_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["total_words"]


def test_failed_job_exits_non_zero(tmp_path):
    result = subprocess.run(
        [sys.executable, "-m", "plotlex", "word-count", str(tmp_path), "out"],
        cwd=Path(plotlex.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "plotlex: missing input" in result.stderr
