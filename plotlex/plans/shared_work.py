"""Caching of intermediate results shared by the file jobs in a batch."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.operators.counts import word_frequencies
from plotlex.operators.portions import estimate_partition_count
from plotlex.operators.ranking import frequency_order
from plotlex.operators.tokens import remove_stop_words
from plotlex.plans.file_jobs import ALL_JOBS, TITLE_CAST_JOIN, FileJob
from plotlex.sources import paths
from plotlex.sources.dump import Dump, LineCounts, ParsedLines

Parser = Callable[[DataFrame], ParsedLines]

_PLOTS = "plot_lines"
_PLOT_PARSERS = {job.parsers[_PLOTS] for job in ALL_JOBS if _PLOTS in job.parsers}


class SharedJobCache:
    """Cache for the plot validation results, the word ranking and the parsed TSV files.

    Each result is computed by the first job that needs it and persisted on executor disks until
    :meth:`close`. Spark recomputes lost partitions. Well-formed plots are not cached, since that
    would duplicate the corpus.
    """

    def __init__(self, spark: SparkSession, dump: Dump):
        self.spark = spark
        self.dump = dump
        self._kept: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def used_by(self, job: FileJob) -> FileJob:
        """Return a copy of one of the five file jobs that uses the cache, with the same output."""
        if job is TITLE_CAST_JOIN:
            parsers = {
                name: partial(self._records, name, job.parsers[name])
                for name in job.inputs
            }
            size_bytes = sum(
                paths.get_size_bytes(self.spark, self.dump.path(name))
                for name in job.inputs
            )
            return replace(
                job, parsers=parsers, compute=partial(job.compute, size=size_bytes)
            )
        parsers = {_PLOTS: partial(self._plots, job.parsers[_PLOTS])}
        compute = self._ranking if job.compute is word_frequencies else job.compute
        return replace(job, parsers=parsers, compute=compute)

    def close(self) -> None:
        """Unpersist all cached results so that the next batch does not read stale data."""
        for df in self._kept.values():
            df.unpersist()

    def _records(self, name: str, parse: Parser, lines: DataFrame) -> ParsedLines:
        """Parse a file once, caching only the columns the job needs and the malformed lines."""
        parsed = parse(lines)
        cached_df = self._keep(
            name, lines.select(_line_if_malformed(parsed.well_formed), *parsed.columns)
        )
        return ParsedLines(
            cached_df, F.col("line").isNull(), list(map(F.col, cached_df.columns[1:]))
        )

    def _plots(self, parse: Parser, lines: DataFrame) -> ParsedLines:
        """Parse the plots for one job, revalidating only lines that at least one job rejects."""
        valid_for_all_jobs = reduce(
            and_, [parser(lines).well_formed for parser in _PLOT_PARSERS]
        )
        cached_df = self._keep(
            _PLOTS, lines.select(_line_if_malformed(valid_for_all_jobs))
        )
        parsed = parse(lines)
        quarantine_candidates = ParsedLines(
            cached_df, F.col("line").isNull() | parsed.well_formed, []
        )
        return _PrevalidatedLines(
            lines, parsed.well_formed, parsed.columns, quarantine_candidates
        )

    def _ranking(
        self, plots: DataFrame, stop_words: DataFrame | None = None
    ) -> DataFrame:
        """Return the cached, sorted ``(word, freq)`` rows. Removing stop words preserves order."""
        # Spark does not coalesce small partitions of a cached result, so set the count explicitly.
        n_partitions = min(
            estimate_partition_count(plots), settings.get_shuffle_partitions(self.spark)
        )
        partitioned_df = word_frequencies(plots).repartitionByRange(
            n_partitions, *frequency_order()
        )
        ranking = self._keep(
            "ranking", partitioned_df.sortWithinPartitions(*frequency_order())
        )
        return ranking if stop_words is None else remove_stop_words(ranking, stop_words)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Return the DataFrame cached as ``name``. The first caller materializes it; others block."""
        with self._locks.setdefault(name, Lock()):
            if name not in self._kept:
                self._kept[name] = df.persist(StorageLevel.DISK_ONLY)
                df.write.format("noop").mode("append").save()
        return self._kept[name]


@dataclass(frozen=True)
class _PrevalidatedLines(ParsedLines):
    """Parsed lines that delegate quarantining to ``suspects`` to avoid rescanning the file."""

    suspects: ParsedLines

    def quarantine(self, path: str, strict: bool = False) -> LineCounts:
        return self.suspects.quarantine(path, strict)


def _line_if_malformed(well_formed: Column) -> Column:
    """Return the raw line if malformed, otherwise null, so that valid rows can still be counted."""
    return F.when(~well_formed, F.col("line")).alias("line")
