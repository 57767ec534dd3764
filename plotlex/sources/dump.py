"""Readers and parsers for the raw dump: the plot, movie, character and stop word files.

Parsers take a DataFrame with a ``line`` column, so they work on files, tables and streams.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plotlex.concurrency import run_concurrently
from plotlex.errors import MalformedInputError
from plotlex.functions import fields
from plotlex.sources import paths, scratch
from plotlex.sources.lines import read_lines, write_lines
from plotlex.sources.tables import Tables

# File name of each input in the "data" directory under the base path.
FILE_NAMES = {
    "plot_lines": "plot_summaries.txt",
    "movie_lines": "movie.metadata.tsv",
    "character_lines": "character.metadata.tsv",
    "stop_words": "stop.txt",
}

# Zero-based positions of the required fields in movie and character lines.
TITLE_FIELDS = {"id": 0, "title": 2}
ACTOR_FIELDS = {"id": 0, "actor": 8}


@dataclass(frozen=True)
class Dump:
    """A base directory whose ``data`` subdirectory contains the input files."""

    base: str

    @property
    def data_folder(self) -> str:
        return paths.join(self.base, "data")

    def path(self, name: str) -> str:
        """Return the path of an input, which may be a single file or a directory of part files."""
        return paths.join(self.data_folder, FILE_NAMES[name])

    @classmethod
    def from_tables(cls, tables: Tables, *names: str) -> "Dump":
        """Create a temporary dump by writing tables of raw lines to text files, one line per row."""
        dump = cls(scratch.create_scratch_dir(tables.spark, "dump"))
        writes = [partial(write_lines, tables[name], dump.path(name)) for name in names]
        run_concurrently(tables.spark, *writes)
        return dump


@dataclass(frozen=True)
class LineCounts:
    """Total and malformed line counts for an input."""

    read: int
    malformed: int


@dataclass(frozen=True)
class ParsedLines:
    """Raw lines with a validation predicate and the column expressions that parse them."""

    lines: DataFrame
    well_formed: Column
    columns: list[Column]

    def rows(self) -> DataFrame:
        """Return one parsed row per well-formed line."""
        return self.lines.filter(self.well_formed).select(*self.columns)

    def rows_or_fail(self) -> DataFrame:
        """Like :meth:`rows`, but fail the consuming job on the first malformed line."""
        error = F.raise_error(F.concat(F.lit("malformed line: "), F.col("line")))
        assertion = F.when(self.well_formed, True).otherwise(error)
        return self.lines.filter(assertion).select(*self.columns)

    def malformed(self) -> DataFrame:
        """Return the malformed lines unchanged."""
        return self.lines.filter(~self.well_formed).select("line")

    def quarantine(self, path: str, strict: bool = False) -> LineCounts:
        """Write the malformed lines to ``path``, then raise if ``strict`` and any were found."""
        observation = Observation()
        observed = self.lines.observe(observation, F.count("*").alias("lines"))
        n_malformed = write_lines(
            observed.filter(~self.well_formed).select("line"), path
        )
        if strict and n_malformed:
            raise MalformedInputError(
                f"{n_malformed} malformed lines, listed in {path}"
            )
        return LineCounts(observation.get["lines"], n_malformed)


def parse_plots(lines: DataFrame, separators: str = "") -> ParsedLines:
    """Parse lines into ``(movie_id, text)``: a leading integer id followed by free text.

    ``separators`` delimit the id in addition to whitespace. Word-based jobs pass their punctuation,
    so ``12.5 x`` parses as movie 12 with the text ``5 x`` instead of being malformed.
    """
    movie_id = fields.parse_leading_id("line", separators)
    text = fields.strip_first_token("line", separators)
    columns = [movie_id.alias("movie_id"), text.alias("text")]
    return ParsedLines(lines, movie_id.isNotNull(), columns)


def parse_tsv(
    lines: DataFrame, positions: Mapping[str, int], **optional: Column
) -> ParsedLines:
    """Extract raw tab-separated fields by position; a line missing any of them is malformed.

    The ``optional`` columns are appended after them and never make a line malformed.
    """
    is_complete = F.array_size(fields.split_tab_fields("line")) > max(
        positions.values()
    )
    columns = {
        name: _get_field(position) for name, position in positions.items()
    } | optional
    return ParsedLines(
        lines, is_complete, [value.alias(name) for name, value in columns.items()]
    )


def parse_movies(lines: DataFrame) -> ParsedLines:
    """Parse the movie file into typed columns."""
    return parse_tsv(
        lines,
        TITLE_FIELDS,
        release_year=fields.parse_year(_get_field(3)),
        revenue=fields.amount(_get_field(4)),
        runtime=fields.parse_unsigned_decimal(_get_field(5)),
        languages=fields.parse_json_values(_get_field(6)),
        countries=fields.parse_json_values(_get_field(7)),
        genres=fields.parse_json_values(_get_field(8)),
    )


def parse_characters(lines: DataFrame) -> ParsedLines:
    """Parse the character file into typed columns."""
    return parse_tsv(
        lines,
        ACTOR_FIELDS,
        character_name=fields.null_if_empty(_get_field(3)),
        gender=fields.null_if_empty(_get_field(5)),
        actor_key=fields.null_if_empty(_get_field(12)),
        birth_year=fields.parse_year(_get_field(4)),
        height=fields.parse_unsigned_decimal(_get_field(6)),
        age=fields.parse_signed_int(_get_field(9)),
    )


def read_documents(spark: SparkSession, path: str, separators: str = "") -> ParsedLines:
    """Read and parse a plot file; see :func:`parse_plots`."""
    return parse_plots(read_lines(spark, path), separators)


def read_tsv(
    spark: SparkSession, path: str, positions: Mapping[str, int]
) -> ParsedLines:
    """Read and parse a tab-separated file; see :func:`parse_tsv`."""
    return parse_tsv(read_lines(spark, path), positions)


def _get_field(position: int) -> Column:
    return F.get(fields.split_tab_fields("line"), position)
