"""Data quality checks for a dump and its stop word list."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plotlex.functions import fields, text
from plotlex.operators.counts import (
    sum_by_key,
    count_by_word,
    union_by_name,
    sum_or_zero,
)
from plotlex.operators.tokens import mark_stop_words, word_rows
from plotlex.sources.dump import (
    ACTOR_FIELDS,
    FILE_NAMES,
    TITLE_FIELDS,
    parse_plots,
    parse_tsv,
)
from plotlex.sources.tables import write_table

STATUS_OK = "ok"


def validate_lines(
    plot_lines: DataFrame, movie_lines: DataFrame, character_lines: DataFrame
) -> DataFrame:
    """Validate every raw line and return ``(input_name, verdict, line)``.

    Plot lines can be flagged as ``blank``, ``bad_id`` or ``punctuated_id`` (accepted only by the
    word-based jobs). Movie and character lines can be flagged as ``short`` (too few fields),
    ``odd_id`` (cannot match any plot id) or ``empty_value``. All other lines are ``ok``.
    """

    def label_lines(name: str, lines: DataFrame, status: Column) -> DataFrame:
        return lines.select(
            F.lit(name).alias("input_name"), status.alias("verdict"), "line"
        )

    return union_by_name(
        label_lines("plot_lines", plot_lines, _plot_line_status()),
        label_lines("movie_lines", movie_lines, _record_status(TITLE_FIELDS["title"])),
        label_lines(
            "character_lines", character_lines, _record_status(ACTOR_FIELDS["actor"])
        ),
    )


def _plot_line_status() -> Column:
    return (
        F.when(fields.parse_leading_id("line").isNotNull(), STATUS_OK)
        .when(
            fields.parse_leading_id("line", text.PUNCTUATION).isNotNull(),
            "punctuated_id",
        )
        .when(
            fields.matches_pattern(
                F.col("line"), f"[{text.escape_char_class(text.WHITESPACE)}]*"
            ),
            "blank",
        )
        .otherwise("bad_id")
    )


def _record_status(value_position: int) -> Column:
    parts = fields.split_tab_fields("line")
    value = F.get(parts, value_position)
    return (
        F.when(value.isNull(), "short")
        .when(~fields.matches_pattern(F.get(parts, 0), "[1-9][0-9]*"), "odd_id")
        .when(value == "", "empty_value")
        .otherwise(STATUS_OK)
    )


def quarantine_invalid_lines(validated_lines: DataFrame, path: str) -> DataFrame:
    """Write lines flagged by :func:`validate_lines`; return ``(input_name, verdict, n_lines)``.

    The input is parsed only once: valid lines are counted by an observation during the write, and
    invalid lines are counted from the quarantine table.
    """
    observation = Observation()
    is_ok = F.col("verdict") == STATUS_OK
    metrics = [
        F.count_if(is_ok & (F.col("input_name") == name)).alias(name)
        for name in FILE_NAMES
    ]
    invalid_lines = write_table(
        validated_lines.observe(observation, *metrics).filter(~is_ok), path
    )
    invalid_counts = invalid_lines.groupBy("input_name", "verdict").agg(
        F.count("*").alias("n_lines")
    )
    valid_counts = [
        (name, STATUS_OK, n_lines)
        for name, n_lines in observation.get.items()
        if n_lines
    ]
    return invalid_counts.union(
        validated_lines.sparkSession.createDataFrame(
            valid_counts, invalid_counts.schema
        )
    )


def find_unmatched_ids(
    plot_lines: DataFrame, movie_lines: DataFrame, character_lines: DataFrame
) -> DataFrame:
    """Return the ids missing from at least one file, with their line count in each file.

    Plot ids are parsed as integers, as in the index, and cast back to strings for comparison. The
    other ids are raw strings, as in the join, so a title with id ``007`` does not match plot 7.
    """
    plots = parse_plots(plot_lines, text.PUNCTUATION).rows()
    ids_by_count_col = {
        "n_plot_lines": plots.select(F.col("movie_id").cast("string").alias("id")),
        "n_movie_lines": parse_tsv(movie_lines, TITLE_FIELDS).rows(),
        "n_character_lines": parse_tsv(character_lines, ACTOR_FIELDS).rows(),
    }
    indicators = [
        df.select("id", F.lit(1).alias(count_col))
        for count_col, df in ids_by_count_col.items()
    ]
    return sum_by_key(["id"], *indicators).filter(F.least(*ids_by_count_col) == 0)


def audit_stop_list(stop_words: DataFrame, plots: DataFrame) -> DataFrame:
    """Return ``(entry, times_listed, can_match, removed, missed)`` per distinct stop list entry.

    Entries are compared verbatim with lowercased words, so one with an uppercase letter, a space or
    a hyphen can never match. ``removed`` counts the occurrences the entry filters out of the plots.
    ``missed`` counts those it was probably intended to filter out and that no other entry covers.
    """
    entries = (
        stop_words.groupBy(F.col("word").alias("entry"))
        .agg(F.count("*").alias("times_listed"))
        .withColumn("can_match", text.words("entry") == F.array("entry"))
    )
    entry_words = entries.withColumn(
        "word", F.explode_outer(F.array_distinct(text.words("entry")))
    )
    word_counts = count_by_word(
        word_rows(plots).join(entry_words.select("word"), "word", "left_semi")
    )
    entry_word_counts = mark_stop_words(entry_words, stop_words).join(
        word_counts, "word", "left"
    )
    return entry_word_counts.groupBy(*entries.columns).agg(
        sum_or_zero(F.when(F.col("can_match"), F.col("freq"))).alias("removed"),
        sum_or_zero(F.when(~F.col("is_stop"), F.col("freq"))).alias("missed"),
    )
