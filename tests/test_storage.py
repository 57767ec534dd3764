"""Tests for the scratch directory, versioned tables and incrementally updated stores."""

import random
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plotlex.errors import NoSharedFolderError
from plotlex.plans.stores import IndexStore, PlotStore, update_index
from plotlex.queries.indexes import INDEX_APPLY_EDITS_SQL, PLOTS_APPLY_EDITS_SQL
from plotlex.sources import paths, scratch
from plotlex.sources.tables import Tables
from plotlex.sources.versioned import AppendTable, CounterTable, UpsertTable
from tests.compare import assert_matches_sql, collect_rows, collect_sorted_rows
from tests.odd_tables import ROWS
from tests.test_plans import get_executed_plan

KEY_COUNT_SCHEMA = "key string, n bigint"


def test_intermediate_results_are_stored_in_scratch_dir(spark):
    stored = scratch.Stored(spark.range(5), total=F.sum("id"))
    assert stored.path.startswith(scratch.get_app_scratch_dir(spark))
    assert (stored.count, stored.measures["total"]) == (5, 10)
    stored.discard()
    assert not paths.exists(spark, stored.path)
    assert paths.exists(spark, scratch.get_app_scratch_dir(spark))


def test_materialize_result_deletes_temp_tables_and_keeps_result(spark):
    temp_tables = []

    def compute():
        temp_tables.append(scratch.Stored(spark.range(3)))
        return temp_tables[0].rows.filter("id > 0")

    assert collect_sorted_rows(scratch.materialize_result(compute).rows) == [(1,), (2,)]
    assert not paths.exists(spark, temp_tables[0].path)


def test_cluster_requires_configured_scratch_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(NoSharedFolderError):
        scratch.get_app_scratch_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_app_scratch_dir(session) == "hdfs:///shared/plotlex-app-1"


@pytest.mark.parametrize("compact_after", [2, 100])
def test_versioned_tables_merge_commits(spark, frame, tmp_path, compact_after):
    commits = [[("a", 1), ("b", 2)], [("a", -1), ("c", 3)], [], [("c", 4)]]
    tables = {
        "append": AppendTable(spark, str(tmp_path / "append"), KEY_COUNT_SCHEMA),
        "upsert": UpsertTable(
            spark, str(tmp_path / "upsert"), KEY_COUNT_SCHEMA, ["key"]
        ),
        "counter": CounterTable(
            spark, str(tmp_path / "counter"), KEY_COUNT_SCHEMA, ["key"]
        ),
    }
    for table in tables.values():
        table.compact_after_commits = compact_after
        assert collect_rows(table.read()) == []
        for version, rows in enumerate(commits):
            table.commit(frame(rows, KEY_COUNT_SCHEMA), version)
            table.commit(frame([("replayed", 9)], KEY_COUNT_SCHEMA), version)
        referenced_files = " ".join(paths.list_input_files(table.read(as_of=2)))
        assert len(table.superseded()) == (2 if compact_after == 2 else 0)
        assert not any(
            directory in referenced_files for directory in table.superseded()
        )
    assert collect_sorted_rows(tables["append"].read()) == sorted(sum(commits, []))
    assert collect_sorted_rows(tables["upsert"].read()) == [
        ("a", -1),
        ("b", 2),
        ("c", 4),
    ]
    assert collect_sorted_rows(tables["counter"].read()) == [("b", 2), ("c", 7)]
    assert collect_sorted_rows(tables["counter"].read(as_of=0)) == commits[0]


def test_crash_before_commit_marker_leaves_table_unchanged(
    spark, frame, tmp_path, monkeypatch
):
    table = CounterTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"])
    table.commit(frame([("a", 1)], KEY_COUNT_SCHEMA), 0)

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "write_note", simulate_crash)
        table.commit(frame([("a", 5)], KEY_COUNT_SCHEMA), 1)
    assert collect_rows(table.read()) == [("a", 1)]
    table.commit(frame([("a", 5)], KEY_COUNT_SCHEMA), 1)
    assert collect_rows(table.read()) == [("a", 6)]


def test_writer_lists_commit_markers_only_once(spark, frame, tmp_path, monkeypatch):
    table, next_writer = (
        CounterTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"]) for _ in range(2)
    )
    table.commit(frame([("a", 1)], KEY_COUNT_SCHEMA), 0)
    with monkeypatch.context() as patch:
        patch.setattr(paths, "names_in", lambda *_: pytest.fail("listed a folder"))
        table.commit(frame([("a", 1)], KEY_COUNT_SCHEMA), 1)
        assert collect_rows(table.read()) == [("a", 2)]
    next_writer.commit(frame([("a", 1)], KEY_COUNT_SCHEMA), 2)
    assert collect_rows(table.read()) == [("a", 3)]


def test_commit_rejects_out_of_order_version(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_COUNT_SCHEMA)
    table.commit(frame([], KEY_COUNT_SCHEMA), 5)
    with pytest.raises(ValueError, match="already at version 5"):
        table.commit(frame([], KEY_COUNT_SCHEMA), 4)


def test_edits_are_order_independent_and_idempotent(spark, frame, odd_dir, tmp_path):
    edits = random.Random(1).sample(ROWS["plot_edits"], len(ROWS["plot_edits"]))
    plot_store = PlotStore(spark, str(tmp_path / "p"))
    index = IndexStore(spark, str(tmp_path / "i"))
    plot_store.initialize(frame(ROWS["plots"], "plots"))
    index.follow(plot_store)
    initial_postings = collect_sorted_rows(index.postings())

    # Apply two batches of edits without syncing the index, as would happen after a crash.
    plot_store.apply(frame(edits[:25], "plot_edits"))
    plot_store.apply(frame(edits[25:], "plot_edits"))
    assert collect_sorted_rows(index.postings()) == initial_postings

    replay_version = plot_store.apply(frame(edits, "plot_edits"))
    index.follow(plot_store)
    assert plot_store.table.changes(replay_version).count() == 0
    assert_matches_sql(plot_store.plots(), PLOTS_APPLY_EDITS_SQL, odd_dir)
    assert_matches_sql(
        index.postings().drop("n_movies"), INDEX_APPLY_EDITS_SQL, odd_dir
    )


def test_update_affects_only_edited_plots(spark, frame, tmp_path):
    early = datetime(2024, 1, 1, tzinfo=UTC)
    late = datetime(2024, 2, 1, tzinfo=UTC)
    plot_store = PlotStore(spark, str(tmp_path))
    initial_rows = [
        (1, 10, "cat dog", None),
        (2, 10, "gone", None),
        (3, 10, "untouched", None),
    ]
    plot_store.initialize(frame(initial_rows, "plots"))
    move_and_delete_edits = [
        (1, 1, 11, "cat", False, late),
        (2, 2, 10, None, True, late),
    ]
    version = plot_store.apply(frame(move_and_delete_edits, "plot_edits"))
    assert collect_sorted_rows(plot_store.word_changes(version, "movie_id")) == [
        ("cat", 10, -1),
        ("cat", 11, 1),
        ("dog", 10, -1),
        ("gone", 10, -1),
    ]
    plot_store.apply(
        frame([(3, 2, 10, "too late to revive it", False, early)], "plot_edits")
    )
    assert collect_sorted_rows(plot_store.plots()) == [
        (1, 11, "cat", 1),
        (3, 10, "untouched", None),
    ]


@pytest.mark.parametrize("is_small", [True, False])
def test_update_ranks_edits_once_and_scans_texts_once(
    spark, large_scale, odd_dir, tmp_path, monkeypatch, is_small
):
    tables = Tables(spark if is_small else large_scale, odd_dir)
    plot_store = PlotStore(tables.spark, str(tmp_path), n_buckets=2)
    plot_store.initialize(tables.scan("plots"))
    assert (
        get_executed_plan(plot_store.word_changes(0, "movie_id")).count("FileScan") == 1
    )

    plans = []
    monkeypatch.setattr(
        plot_store.table, "commit", lambda df, _: plans.append(get_executed_plan(df))
    )
    plot_store.apply(tables["plot_edits"])
    [plan] = plans
    assert plan.count("Window [") == 1
    assert plan.count("FileScan") == (3 if is_small else 2)
    assert ("LeftSemi, BuildRight" in plan) == is_small


@pytest.mark.parametrize("is_small", [True, False])
def test_update_handles_nulls_and_duplicate_ids(
    spark, large_scale, frame, tmp_path, is_small
):
    session = spark if is_small else large_scale
    edited_at = datetime(2024, 1, 1, tzinfo=UTC)
    # Synthetic rows. A null id never matches, and an edit replaces every row with a duplicate id.
    initial_rows = [
        (1, 10, None),
        (2, 10, "a"),
        (3, 11, "b"),
        (3, 11, "c"),
        (None, 12, "d"),
        (4, 13, ""),
    ]
    edits = [(1, 10, "e"), (2, 10, None), (3, 11, "f"), (None, 12, "d"), (5, None, "g")]
    index = update_index(
        str(tmp_path),
        frame([(*plot, None) for plot in initial_rows], "plots", session),
        frame(
            [(n, *edit, False, edited_at) for n, edit in enumerate(edits)] * 2,
            "plot_edits",
            session,
        ),
    )
    expected = [("d", 1, "12,2"), ("e", 1, "10,1"), ("f", 1, "11,2"), ("g", 1, "1")]
    assert collect_sorted_rows(index.postings()) == expected
