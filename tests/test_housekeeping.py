"""Tests for cleanup of the shared scratch directory and listing of superseded table versions."""

import pytest

from plotlex import cli
from plotlex.queries import network
from plotlex.sources import paths, scratch
from plotlex.sources.versioned import AppendTable


@pytest.mark.parametrize(
    "query",
    [
        network.actor_components,
        network.actor_communities,
    ],
)
def test_job_cleans_up_all_scratch_tables_except_result(spark, odd_dir, query):
    def list_scratch_tables() -> set[str]:
        names = paths.names_in(spark, scratch.get_app_scratch_dir(spark))
        return {name for name in names if name.startswith("table-")}

    tables_before = list_scratch_tables()
    result_df = query(spark, odd_dir)
    [remaining_table] = list_scratch_tables() - tables_before
    assert result_df.inputFiles() and all(
        remaining_table in path for path in result_df.inputFiles()
    )


def test_superseded_directories_are_listed_but_not_deleted(
    spark, frame, tmp_path, capsys
):
    (tmp_path / "checkpoint").mkdir()
    table = AppendTable(spark, str(tmp_path / "counts"), "n bigint")
    for version in range(2):
        table.commit(frame([(version,)], "n bigint"), version)
        table.compact()

    assert cli.main(["superseded", str(tmp_path)]) == 0
    oldest_dir = tmp_path / "counts" / "changes" / "version=0"
    assert (
        capsys.readouterr().out.splitlines() == [str(oldest_dir)]
        and oldest_dir.is_dir()
    )
    assert cli.main(["superseded", str(tmp_path / "missing")]) == 1
