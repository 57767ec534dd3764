"""Exact-output tests for the file jobs, batch run and staged index build on a synthetic dump."""

from pathlib import Path

import pytest

from plotlex.errors import MalformedInputError, MissingInputError, UnsafeOutputError
from plotlex.plans import file_jobs
from plotlex.plans.batch import run_batch
from plotlex.plans.file_jobs import (
    ALL_JOBS,
    INVERTED_INDEX,
    WORD_COUNT,
    WORD_FREQ,
    JobReport,
)
from plotlex.plans.loading import load_file
from plotlex.plans.saved_counts import StagedIndexBuild
from plotlex.sources.dump import Dump
from tests.compare import collect_rows
from tests.files import (
    DUMP,
    EXPECTED_OUTPUTS,
    list_part_files,
    read_output_lines,
    make_dump,
    write_file,
)

# Synthetic corruption: one line that no job accepts, and one that only the word-based jobs accept.
DIRTY_PLOTS = [*DUMP["plot_lines"], "xx a", "12.5 b"]


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda job: job.name)
@pytest.mark.parametrize("single_file", [False, True])
def test_job_writes_expected_lines(large_scale, tmp_path, job, single_file):
    report = job.run(
        large_scale, make_dump(tmp_path), "out", strict=True, single_file=single_file
    )
    assert read_output_lines(tmp_path / "out") == EXPECTED_OUTPUTS[job.name]
    assert (report.lines_malformed, report.lines_written) == (
        0,
        len(EXPECTED_OUTPUTS[job.name]),
    )
    assert not single_file or len(list_part_files(tmp_path / "out")) == 1
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "data",
        "out",
        "quarantine",
    ]


def test_malformed_lines_are_quarantined(spark, tmp_path):
    base_dir = make_dump(tmp_path, plot_lines=DIRTY_PLOTS)
    assert WORD_COUNT.run(spark, base_dir, "total") == JobReport("word_count", 7, 2, 1)
    assert WORD_FREQ.run(spark, base_dir, "freq") == JobReport("word_freq", 7, 1, 15)
    assert read_output_lines(tmp_path / "total") == ["15"]
    assert read_output_lines(tmp_path / "quarantine/total/plot_lines") == [
        "xx a",
        "12.5 b",
    ]
    assert read_output_lines(tmp_path / "quarantine/freq/plot_lines") == ["xx a"]


def test_strict_failure_preserves_existing_output(spark, tmp_path):
    base_dir = make_dump(tmp_path, plot_lines=DIRTY_PLOTS)
    write_file(tmp_path / "out" / "part-0", ["earlier"])
    with pytest.raises(MalformedInputError):
        WORD_FREQ.run(spark, base_dir, "out", strict=True)
    with pytest.raises(MalformedInputError):
        load_file(spark, base_dir, "plot_lines", "out", strict=True)
    assert read_output_lines(tmp_path / "out") == ["earlier"]


@pytest.mark.parametrize(
    "output",
    ["", ".", "/", "..", "../x", "/x", "data", "data/stop.txt", "data/x", "quarantine"],
)
def test_unsafe_output_names_are_rejected(spark, tmp_path, output):
    base_dir = make_dump(tmp_path)
    with pytest.raises(UnsafeOutputError):
        WORD_COUNT.run(spark, base_dir, output)
    assert len(list(tmp_path.rglob("*"))) == 1 + len(DUMP)


def test_stop_list_is_required_but_may_be_empty(spark, tmp_path):
    with pytest.raises(MissingInputError, match="stop.txt"):
        file_jobs.WORD_FREQ_STOP.run(spark, make_dump(tmp_path, stop_words=None), "out")
    file_jobs.WORD_FREQ_STOP.run(spark, make_dump(tmp_path, stop_words=[]), "out")
    assert read_output_lines(tmp_path / "out") == EXPECTED_OUTPUTS["word_freq"]


def test_index_supports_stop_word_filtering_and_blocks(spark, tmp_path):
    base_dir = make_dump(tmp_path)
    INVERTED_INDEX.with_stop_list().run(spark, base_dir, "kept")
    expected = [
        line
        for line in EXPECTED_OUTPUTS["inverted_index"]
        if not line.startswith(("the\t", "a\t"))
    ]
    assert read_output_lines(tmp_path / "kept") == expected
    file_jobs.blocked_index_job(10).run(spark, base_dir, "blocks")
    assert read_output_lines(tmp_path / "blocks")[9:11] == [
        "the\t0\t9,1",
        "the\t1\t10,2",
    ]


def test_batch_fails_fast_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="character"):
        run_batch(spark, make_dump(tmp_path, character_lines=None))
    assert not (tmp_path / "output").exists()


def test_restarted_batch_skips_up_to_date_jobs(spark, tmp_path):
    def list_files_by_job() -> dict[str, list[Path]]:
        return {
            job: list_part_files(tmp_path / "output" / job) for job in EXPECTED_OUTPUTS
        }

    def get_rerun_jobs(files_before: dict) -> list[str]:
        return [
            job
            for job, files in list_files_by_job().items()
            if files != files_before[job]
        ]

    base_dir = make_dump(tmp_path, movie_lines=["too short"])
    with pytest.raises(MalformedInputError):
        run_batch(spark, base_dir, strict=True)

    files_before = list_files_by_job()
    write_file(Dump(base_dir).path("movie_lines"), DUMP["movie_lines"])
    report = run_batch(spark, base_dir, strict=True)
    assert get_rerun_jobs(files_before) == ["title_cast_join"]
    assert {
        job: read_output_lines(tmp_path / "output" / job) for job in EXPECTED_OUTPUTS
    } == EXPECTED_OUTPUTS
    assert collect_rows(report) == [
        ("word_count", 5, 0, 1),
        ("word_freq", 5, 0, 13),
        ("word_freq_stop", 5, 0, 11),
        ("inverted_index", 5, 0, 13),
        ("title_cast_join", 10, 0, 5),
    ]

    files_before = list_files_by_job()
    write_file(Dump(base_dir).path("stop_words"), ["cat"])
    run_batch(spark, base_dir, strict=True)
    assert get_rerun_jobs(files_before) == ["word_freq_stop"]


def test_uninterrupted_staged_build_cleans_up_staging(spark, tmp_path):
    StagedIndexBuild(spark, make_dump(tmp_path), "index").finish()
    assert read_output_lines(tmp_path / "index") == EXPECTED_OUTPUTS["inverted_index"]
    assert list((tmp_path / "staging" / "index").iterdir()) == []


def test_restart_reads_all_staged_files_without_rereading_plots(large_scale, tmp_path):
    base_dir = make_dump(tmp_path)
    staged_dir = StagedIndexBuild(large_scale, base_dir, "index").count()
    assert len(list_part_files(staged_dir)) > 1
    write_file(Dump(base_dir).path("plot_lines"), ["1 newer"])

    StagedIndexBuild(large_scale, base_dir, "index").finish()
    assert read_output_lines(tmp_path / "index") == EXPECTED_OUTPUTS["inverted_index"]
    assert list((tmp_path / "staging" / "index").iterdir()) == []


def test_counts_staged_by_another_process_are_used_once_and_not_deleted(
    spark, tmp_path
):
    base_dir = make_dump(tmp_path)
    staged_dir = tmp_path / "staging" / "index" / "counts-0"
    write_file(staged_dir / "part-0", ["saved\t1\t2"])
    write_file(staged_dir / "_COMPLETE", [])
    StagedIndexBuild(spark, base_dir, "index").finish()
    assert read_output_lines(tmp_path / "index") == ["saved\t1,2"]

    StagedIndexBuild(spark, base_dir, "index").finish()
    assert read_output_lines(tmp_path / "index") == EXPECTED_OUTPUTS["inverted_index"]
    assert list_part_files(staged_dir)


def test_incomplete_staging_is_ignored(spark, tmp_path):
    write_file(
        tmp_path / "staging" / "index" / "counts-0" / "part-0", ["partial\t1\t1"]
    )
    StagedIndexBuild(spark, make_dump(tmp_path), "index").finish()
    assert read_output_lines(tmp_path / "index") == EXPECTED_OUTPUTS["inverted_index"]


def test_staged_counts_are_preserved_when_second_stage_fails(spark, tmp_path):
    build = StagedIndexBuild(spark, make_dump(tmp_path), "index")
    staged_dir = build.count()
    write_file(Path(staged_dir, "part-damaged"), ["cat\t1\tmany"])
    with pytest.raises(Exception, match="but found"):
        build.finish()
    assert build.staged_counts() == staged_dir
