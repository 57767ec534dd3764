"""The five file jobs, which read a dump's text files and write a directory of sorted text lines.

Each job validates its input and writes malformed lines to ``<base>/quarantine/<output>/<input>``.
Strict mode validates first and fails before modifying any existing output. The result is computed
in a single Spark plan with no intermediate files, so an interrupted job can simply be rerun.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotlex.concurrency import run_concurrently
from plotlex.errors import UnsafeOutputError
from plotlex.functions.text import PUNCTUATION
from plotlex.operators import counts, groups, postings
from plotlex.operators.portions import repartition_by_range_if_large
from plotlex.operators.ranking import SortOrder, frequency_order
from plotlex.sources import paths
from plotlex.sources.dump import (
    ACTOR_FIELDS,
    TITLE_FIELDS,
    Dump,
    ParsedLines,
    parse_plots,
    parse_tsv,
)
from plotlex.sources.lines import read_lines, read_records, read_stop_words, write_lines

parse_plots_for_words = partial(parse_plots, separators=PUNCTUATION)
parse_titles = partial(parse_tsv, positions=TITLE_FIELDS)
parse_actors = partial(parse_tsv, positions=ACTOR_FIELDS)


@dataclass(frozen=True)
class JobReport:
    """Input and output line counts for a completed job."""

    job: str
    lines_read: int
    lines_malformed: int
    lines_written: int


@dataclass(frozen=True)
class FileJob:
    """A transformation with its input parsers, output schema and sort order.

    ``compute`` receives the parsed rows of each input, in the order of ``parsers``, plus a
    ``stop_words`` keyword argument if ``uses_stop_list`` is set.
    """

    name: str
    parsers: Mapping[str, Callable[[DataFrame], ParsedLines]]
    compute: Callable[..., DataFrame]
    schema: str
    order: Callable[[], SortOrder] = tuple
    uses_stop_list: bool = False

    @property
    def inputs(self) -> list[str]:
        """The names of the dump files that the job requires."""
        return [*self.parsers, *(["stop_words"] if self.uses_stop_list else [])]

    def with_stop_list(self) -> "FileJob":
        """Return a copy of this job that filters out the dump's stop words."""
        return replace(self, name=f"{self.name}_stop", uses_stop_list=True)

    def run(
        self,
        spark: SparkSession,
        base: str,
        output: str,
        *,
        strict: bool = False,
        single_file: bool = False,
    ) -> JobReport:
        """Read the dump at ``base`` and write ``<base>/<output>``, overwriting existing output."""
        dump = Dump(base)
        output_path = output_folder(spark, dump, output)
        paths.require_inputs_exist(spark, *map(dump.path, self.inputs))

        parsed_inputs = {
            name: parse(read_lines(spark, dump.path(name)))
            for name, parse in self.parsers.items()
        }
        validators = [
            partial(lines.quarantine, quarantine_folder(dump, output, name), strict)
            for name, lines in parsed_inputs.items()
        ]
        compute = self.compute
        if self.uses_stop_list:
            compute = partial(
                compute, stop_words=read_stop_words(spark, dump.path("stop_words"))
            )

        def write_output() -> int:
            result_df = compute(*[lines.rows() for lines in parsed_inputs.values()])
            return write_lines(result_df, output_path, self.order(), single_file)

        if strict:
            input_stats = run_concurrently(spark, *validators)
            lines_written = write_output()
        else:
            *input_stats, lines_written = run_concurrently(
                spark, *validators, write_output
            )
        return JobReport(
            self.name,
            lines_read=sum(stats.read for stats in input_stats),
            lines_malformed=sum(stats.malformed for stats in input_stats),
            lines_written=lines_written,
        )

    def read_output(self, spark: SparkSession, base: str, output: str) -> DataFrame:
        """Read the output of :meth:`run` with the job's schema and sort order."""
        return read_records(spark, paths.join(base, output), self.schema, self.order())


def output_folder(spark: SparkSession, dump: Dump, output: str) -> str:
    """Return the output path, which must be under the base and not overlap data or quarantine."""
    if any(part in ("", ".", "..") for part in output.rstrip("/").split("/")):
        raise UnsafeOutputError(
            f"output {output!r} is not the name of a folder in {dump.base}"
        )
    output_path = paths.join(dump.base, output)
    paths.check_no_overlap(
        spark, output_path, [dump.data_folder, quarantine_folder(dump)]
    )
    return output_path


def quarantine_folder(dump: Dump, *names: str) -> str:
    """Return the quarantine path for malformed lines, nested by output and input name."""
    return paths.join(dump.base, "quarantine", *names)


def index_lines(term_frequencies: DataFrame) -> DataFrame:
    """Return the ``(word, postings)`` fields of each index line, ready to be sorted by word."""
    return repartition_by_range_if_large(
        postings.collect_postings(term_frequencies).select("word", "postings"), "word"
    )


def _build_full_index(
    plots: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    return index_lines(counts.term_frequencies(plots, stop_words))


def _title_cast_lines(
    titles: DataFrame, actors: DataFrame, size: int | None = None
) -> DataFrame:
    tagged_df = groups.tagged_union(titles, actors)
    return groups.concat_by_key(tagged_df, by_range=True, size=size).select(
        "id", "joined"
    )


WORD_COUNT = FileJob(
    name="word_count",
    parsers={"plot_lines": parse_plots},
    compute=counts.total_words,
    schema="total_words bigint",
)

WORD_FREQ = FileJob(
    name="word_freq",
    parsers={"plot_lines": parse_plots_for_words},
    compute=counts.word_frequencies,
    schema="word string, freq bigint",
    order=frequency_order,
)

WORD_FREQ_STOP = WORD_FREQ.with_stop_list()

INVERTED_INDEX = FileJob(
    name="inverted_index",
    parsers={"plot_lines": parse_plots_for_words},
    compute=_build_full_index,
    schema="word string, postings string",
    order=lambda: ["word"],
)

TITLE_CAST_JOIN = FileJob(
    name="title_cast_join",
    parsers={"movie_lines": parse_titles, "character_lines": parse_actors},
    compute=_title_cast_lines,
    schema="id string, joined string",
    order=lambda: ["id"],
)

ALL_JOBS = (WORD_COUNT, WORD_FREQ, WORD_FREQ_STOP, INVERTED_INDEX, TITLE_CAST_JOIN)


def blocked_index_job(width: int) -> FileJob:
    """Return an index job for very large corpora: one line per word and range of ``width`` ids."""

    def compute(plots: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
        blocks_df = postings.posting_blocks(
            counts.term_frequencies(plots, stop_words), width
        )
        return repartition_by_range_if_large(
            blocks_df.select("word", "block", "postings"), "word", "block"
        )

    return replace(
        INVERTED_INDEX,
        compute=compute,
        schema="word string, block bigint, postings string",
        order=lambda: ["word", "block"],
    )
