"""Tests that streaming views match batch results regardless of input order or restarts."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plotlex.queries import streams
from plotlex.sources.tables import SCHEMAS, Tables
from plotlex.sources.versioned import AppendTable
from plotlex.streaming import words
from plotlex.streaming.alerts import SearchAlerts
from plotlex.streaming.feeds import read_line_stream, read_table_stream
from plotlex.streaming.titles import TitleCastLines, union_input_lines
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.files import write_file
from tests.odd_tables import ROWS, START_TIME, to_arrow_table

# View name -> (source tables, view factory, reference SQL for the final result).
VIEWS = {
    "frequencies": (
        ["plot_lines"],
        lambda tables, path: words.WordFrequencies(
            tables.spark, path, tables["stop_words"]
        ),
        streams.STREAM_WORD_FREQ_STOP_SQL,
    ),
    "daily counts": (
        ["plots"],
        lambda tables, path: words.DailyWordCounts(tables.spark, path),
        streams.STREAM_DAILY_WORD_COUNT_SQL,
    ),
    "index": (
        ["plots"],
        lambda tables, path: words.InvertedIndex(tables.spark, path),
        streams.STREAM_INVERTED_INDEX_SQL,
    ),
    "titles and cast": (
        ["movie_lines", "character_lines"],
        lambda tables, path: TitleCastLines(tables.spark, path),
        streams.STREAM_TITLE_CAST_JOIN_SQL,
    ),
    "edits": (
        ["plot_edits"],
        lambda tables, path: words.EditedWordFrequencies(tables.spark, path).initialize(
            tables["plots"]
        ),
        streams.STREAM_EDITED_WORD_FREQ_SQL,
    ),
    "alerts": (
        ["plots"],
        lambda tables, path: SearchAlerts(tables.spark, path, tables["saved_searches"]),
        streams.STREAM_SEARCH_ALERTS_SQL,
    ),
    "trends": (
        ["plots"],
        lambda tables, path: words.TrendingWords(
            tables.spark, path, tables["stop_words"]
        ),
        streams.STREAM_TRENDING_WORDS_SQL,
    ),
}


def write_stream_batch(input_dir: Path, table: str, rows: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(
        to_arrow_table(rows, SCHEMAS[table]), input_dir / f"{file_index}.parquet"
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    inputs, create_view, sql = VIEWS[name]
    shuffled = {
        table: random.Random(3).sample(ROWS[table], len(ROWS[table]))
        for table in inputs
    }

    def write_input_batch(batch_index: int) -> None:
        for table in inputs:
            write_stream_batch(tmp_path / table, table, shuffled[table][batch_index::3])

    def run_stream():
        sources = [
            read_table_stream(spark, str(tmp_path / table), table, 1)
            for table in inputs
        ]
        view = create_view(Tables(spark, odd_dir), str(tmp_path / "view"))
        return view.catch_up(
            union_input_lines(*sources) if len(sources) > 1 else sources[0]
        )

    write_input_batch(0)
    run_stream()

    # Fail after the micro-batch's first table commit, before Spark checkpoints it as complete.
    original_commit = AppendTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError("stopped on purpose")

    write_input_batch(1)
    with monkeypatch.context() as patch:
        patch.setattr(
            words.EditedWordFrequencies, "initialize", lambda view, plots: view
        )
        patch.setattr(AppendTable, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_stream()

    write_input_batch(2)
    assert_matches_sql(run_stream(), sql, odd_dir)


def test_running_view_ingests_text_files_and_quarantines_malformed_lines(
    spark, frame, tmp_path
):
    (tmp_path / "in").mkdir()
    view = words.WordFrequencies(
        spark, str(tmp_path / "view"), frame([("the",)], "stop_words")
    )
    query = view.start(
        read_line_stream(spark, str(tmp_path / "in")), every="100 milliseconds"
    )
    try:
        # The line without an ID is deliberately malformed and should be quarantined.
        for file_index, lines in enumerate([["1 The cat", "no id"], ["2 cat-dog"]]):
            write_file(tmp_path / "arriving", lines)
            (tmp_path / "arriving").rename(tmp_path / "in" / f"{file_index}.txt")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(view.read()) == [("cat", 2), ("dog", 1)]
    assert collect_sorted_rows(view.quarantine.read()) == [("no id",)]


def test_late_arriving_plot_can_clear_next_week_trends(spark, frame, tmp_path):
    view = words.TrendingWords(spark, str(tmp_path / "view"), frame([], "stop_words"))

    def ingest_and_collect(plot: tuple) -> list[tuple]:
        write_stream_batch(tmp_path / "in", "plots", [plot])
        trends_df = view.catch_up(
            read_table_stream(spark, str(tmp_path / "in"), "plots")
        )
        return [(row.week_start.day, row.word, row.freq) for row in trends_df.collect()]

    assert ingest_and_collect((1, 1, "cat", START_TIME.replace(day=10))) == [
        (8, "cat", 1)
    ]
    assert ingest_and_collect((2, 1, "cat cat", START_TIME)) == [(1, "cat", 2)]


@pytest.mark.parametrize(
    ("name", "row", "most_partitions"),
    [
        ("titles and cast", ("17\tkey\tAnother title",), 1),
        ("edits", (999, 3, 17, "new text", False, START_TIME), 1),
        ("trends", (999, 17, "cat", START_TIME), 3),
    ],
)
def test_single_row_batch_reads_only_affected_partitions(
    spark, frame, odd_dir, tmp_path, monkeypatch, name, row, most_partitions
):
    [table, *_], create_view, _ = VIEWS[name]
    view = create_view(Tables(spark, odd_dir), str(tmp_path))
    original_read = AppendTable.read
    files = []

    def process_batch(rows: list[tuple], batch_id: int) -> None:
        batch = frame(rows, table)
        is_titles = isinstance(view, TitleCastLines)
        view.update(
            (
                union_input_lines(batch, batch.limit(0))
                if is_titles
                else view.prepare(batch)
            ),
            batch_id,
        )

    def read_and_track_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files.extend(df.inputFiles())
        return df

    process_batch(ROWS[table], 0)
    monkeypatch.setattr(AppendTable, "read", read_and_track_files)
    process_batch([row], 1)
    scanned_partitions = {re.search(r"part=-?\d+", file)[0] for file in files}
    all_partitions = {path.name for path in tmp_path.rglob("part=*")}
    assert 0 < len(scanned_partitions) <= most_partitions < len(all_partitions)
