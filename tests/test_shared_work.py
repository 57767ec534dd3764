"""Tests that a batch computes shared work once and writes the same output as standalone jobs."""

from dataclasses import astuple
from pathlib import Path

import pytest

from plotlex import settings
from plotlex.errors import MalformedInputError, UnsafeOutputError
from plotlex.plans import file_jobs
from plotlex.plans.batch import run_batch
from plotlex.sources import dump, paths
from plotlex.sources.lines import write_lines
from tests.compare import collect_rows
from tests.files import DUMP, read_output_lines, make_dump, write_file
from tests.test_plans import get_executed_plan
from tests.test_portions import get_shuffle_task_count

# Synthetic bad records: blank and duplicate lines, ids that only some jobs accept, missing fields.
EDGE_CASE_LINES = {
    "plot_lines": [
        "",
        "xx a",
        "xx a",
        "12.5 b",
        "-9223372036854775808 c",
        "\ufeff3 d",
        "10\tcat",
    ],
    "movie_lines": ["", "too short", "3\tm3\t", "\t\tNo id", "10\tm10\tAlpha"],
    "character_lines": ["", "9\t1\t2\t3\t4\t5\t6\t7\t", "\t" * 8 + "No id"],
}
DIRTY_DUMP = {name: DUMP[name] + lines for name, lines in EDGE_CASE_LINES.items()}


@pytest.mark.parametrize(
    "files", [DIRTY_DUMP, dict.fromkeys(DUMP, [])], ids=["dirty", "empty"]
)
def test_batch_output_matches_standalone_jobs(spark, large_scale, tmp_path, files):
    def read_outputs(output_dir: str) -> dict[Path, list[str]]:
        roots = [tmp_path / output_dir, tmp_path / "quarantine" / output_dir]
        return {
            marker.relative_to(root): read_output_lines(marker.parent)
            for root in roots
            for marker in root.rglob("_SUCCESS")
        }

    base_dir = make_dump(tmp_path, **files)
    reports = [
        astuple(job.run(spark, base_dir, f"alone/{job.name}"))
        for job in file_jobs.ALL_JOBS
    ]
    assert (
        collect_rows(run_batch(spark, base_dir, "single", single_file=True)) == reports
    )
    assert collect_rows(run_batch(large_scale, base_dir, "parts")) == reports
    assert len(read_outputs("alone")) == 11
    assert read_outputs("single") == read_outputs("parts") == read_outputs("alone")


def test_batch_shares_scans_and_scales_partitions_with_file_size(
    spark, tmp_path, monkeypatch
):
    session, scanned_files = spark.newSession(), {}
    session.conf.set(settings.CHUNK_BYTES.key, 1)

    def spy_write_lines(df, path, order=(), single_file=False):
        name = Path(path).name
        if files := paths.list_input_files(df):
            scanned_files[name] = [Path(file).name for file in files]
        if name.startswith("word_freq"):
            plan_after_ranking = get_executed_plan(df.orderBy(*order)).split(
                "InMemoryRelation"
            )[0]
            assert "Exchange" not in plan_after_ranking
        if name == "title_cast_join":
            assert get_shuffle_task_count(r"rangepartitioning\(id#[^,]+", df) > 50
        return write_lines(df, path, order, single_file)

    monkeypatch.setattr(dump, "write_lines", spy_write_lines)
    monkeypatch.setattr(file_jobs, "write_lines", spy_write_lines)
    run_batch(session, make_dump(tmp_path))
    assert scanned_files == {
        "word_count": ["plot_summaries.txt"],
        "word_freq_stop": ["stop.txt"],
        "inverted_index": ["plot_summaries.txt"],
    }


def test_failed_batch_unpersists_cached_data(spark, tmp_path):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    ids_before = get_persisted_rdd_ids()
    with pytest.raises(MalformedInputError):
        run_batch(spark, make_dump(tmp_path, **DIRTY_DUMP), strict=True)
    assert get_persisted_rdd_ids() <= ids_before


def test_batch_does_not_overwrite_target_of_symlinked_input(spark, tmp_path):
    target_dirs = {
        "plot_lines": tmp_path / "output/word_freq",
        "movie_lines": tmp_path / "quarantine/output/title_cast_join/movie_lines",
    }
    base_dir = make_dump(tmp_path, **dict.fromkeys(target_dirs))
    for name, target_dir in target_dirs.items():
        write_file(target_dir / "part-0", DUMP[name])
        Path(dump.Dump(base_dir).path(name)).symlink_to(target_dir)
    with pytest.raises(UnsafeOutputError):
        run_batch(spark, base_dir)
    assert all(
        read_output_lines(target_dir) == DUMP[name]
        for name, target_dir in target_dirs.items()
    )
