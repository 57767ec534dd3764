"""Jobs that reuse saved counts to avoid rereading the source text."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex.operators.counts import sum_by_key, term_frequencies
from plotlex.operators.ranking import sort_by_frequency
from plotlex.plans.file_jobs import (
    index_lines,
    output_folder,
    parse_plots_for_words,
    quarantine_folder,
)
from plotlex.sources import paths
from plotlex.sources.dump import Dump
from plotlex.sources.lines import read_counts, read_lines, write_lines
from plotlex.sources.scratch import ManagedDir

log = logging.getLogger(__name__)

# Staging marker files: _COMPLETE once all counts are written, _SPENT once the index is built.
_COMPLETE = "_COMPLETE"
_SPENT = "_SPENT"

# Staging directories created by this process, keyed by path. Only these may be deleted.
_attempt_dirs: dict[str, ManagedDir] = {}


def rank_saved_counts(spark: SparkSession, run_paths: Mapping[str, str]) -> DataFrame:
    """Sum and rank the ``word TAB count`` outputs of multiple runs.

    ``run_paths`` maps each run's output column name to its directory; ``freq`` is the total.
    """
    run_dfs = [
        read_counts(spark, path).toDF("word", column)
        for column, path in run_paths.items()
    ]
    merged_df = sum_by_key(["word"], *run_dfs)
    return sort_by_frequency(merged_df.withColumn("freq", sum(map(F.col, run_paths))))


class StagedIndexBuild:
    """An index build that checkpoints its term frequencies so a restart can skip counting.

    Each attempt writes to a new directory under ``<base>/staging/<output>``. A restart reuses a
    directory only if it is marked complete and has not already been used to build an index.
    """

    def __init__(self, spark: SparkSession, base: str, output: str):
        self.spark = spark
        self.dump = Dump(base)
        self.output = output
        self.target = output_folder(spark, self.dump, output)
        self.staging = paths.join(base, "staging", output)
        paths.check_no_overlap(spark, self.target, [self.staging])

    def count(self, strict: bool = False) -> str:
        """Stage term frequencies as ``word TAB id TAB tf`` lines and return their directory."""
        plots = parse_plots_for_words(
            read_lines(self.spark, self.dump.path("plot_lines"))
        )
        plots.quarantine(
            quarantine_folder(self.dump, self.output, "plot_lines"), strict
        )
        attempt_dir = ManagedDir(self.spark, self.staging, "counts")
        counts_path, _attempt_dirs[attempt_dir.path] = attempt_dir.path, attempt_dir
        write_lines(term_frequencies(plots.rows()), counts_path)
        paths.write_note(self.spark, paths.join(counts_path, _COMPLETE))
        return counts_path

    def finish(self, strict: bool = False, single_file: bool = False) -> int:
        """Write the index from staged counts, computing them if needed, and return its line count.

        On success, all attempts this process staged for the output are deleted, complete or not.
        Complete attempts from earlier processes are marked ``_SPENT`` and left to their owner.
        """
        counts_path = self.staged_counts() or self.count(strict)
        index_df = index_lines(read_counts(self.spark, counts_path, per_movie=True))
        lines_written = write_lines(index_df, self.target, ["word"], single_file)
        for attempt_path in _attempt_dirs.keys() & self._attempts():
            _attempt_dirs.pop(attempt_path).remove()
        while stale_path := self.staged_counts():
            paths.write_note(self.spark, paths.join(stale_path, _SPENT))
            log.info("%s is no longer needed", stale_path)
        return lines_written

    def staged_counts(self) -> str | None:
        """Return the most recently completed staging directory not marked ``_SPENT``, or None."""
        reusable_paths = [
            path
            for path in self._attempts()
            if paths.exists(self.spark, paths.join(path, _COMPLETE))
            and not paths.exists(self.spark, paths.join(path, _SPENT))
        ]
        return max(reusable_paths, key=self._completed_at, default=None)

    def _attempts(self) -> list[str]:
        return [
            paths.join(self.staging, name)
            for name in paths.names_in(self.spark, self.staging)
        ]

    def _completed_at(self, attempt_path: str) -> int:
        return paths.get_modification_time(
            self.spark, paths.join(attempt_path, _COMPLETE)
        )
