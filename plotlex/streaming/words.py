"""Streaming views of word counts, frequencies, trends and indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex.functions.dates import utc_date, utc_week_start
from plotlex.functions.text import PUNCTUATION, piece_count
from plotlex.operators.counts import sum_by_key, term_frequencies, word_frequencies
from plotlex.operators.ranking import top_k
from plotlex.plans.stores import INITIAL_VERSION, IndexStore, PlotStore
from plotlex.sources.dump import parse_plots
from plotlex.sources.versioned import AppendTable, CounterTable, UpsertTable
from plotlex.streaming.view import StreamingView


class WordFrequencies(StreamingView):
    """Word frequencies ``(word, freq)`` from a stream of raw plot lines, excluding stop words."""

    def __init__(self, spark: SparkSession, folder: str, stop_words: DataFrame):
        super().__init__(spark, folder)
        self.stop_words = stop_words
        self.quarantine = AppendTable(spark, self.path("quarantine"), "line string")
        self.counts = CounterTable(
            spark, self.path("counts"), "word string, freq bigint", ["word"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        plots = parse_plots(batch_df, PUNCTUATION)
        self.quarantine.commit(plots.malformed(), batch_id)
        self.counts.commit(
            word_frequencies(plots.rows(), stop_words=self.stop_words), batch_id
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class DailyWordCounts(StreamingView):
    """Totals ``(added_on, n_plots, total_words)`` per UTC day from a stream of plots.

    The streaming state holds one row per day. A late plot triggers an upsert of its day's row.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "added_on date, n_plots bigint, total_words bigint"
        self.days = UpsertTable(spark, self.path("days"), schema, ["added_on"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(F.col("added_at").isNotNull())
            .groupBy(utc_date("added_at").alias("added_on"))
            .agg(
                F.count("*").alias("n_plots"),
                F.sum(piece_count("text")).alias("total_words"),
            )
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.days.versions():
            # Evaluate the replayed batch anyway, since the state store only advances when it runs.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.days.commit(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class InvertedIndex(StreamingView):
    """Index ``(word, n_movies, postings)`` from a stream of plots, tokenizing each text once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.index = IndexStore(spark, self.path("index"))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch does not expose its input files, so compute its size from the text column.
        size_bytes = batch_df.select(F.sum(F.octet_length("text"))).first()[0] or 0
        self.index.table.commit(term_frequencies(batch_df, size=size_bytes), batch_id)

    def read(self) -> DataFrame:
        return self.index.postings()


class EditedWordFrequencies(StreamingView):
    """Word frequencies ``(word, freq, initial_freq)`` from a stream of edits.

    Call :meth:`initialize` first. The word counts of replaced or deleted texts are retracted.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = 32):
        super().__init__(spark, folder)
        self.plots = PlotStore(spark, self.path("plots"), n_buckets)
        schema = "word string, freq bigint, initial_freq bigint"
        self.counts = CounterTable(spark, self.path("counts"), schema, ["word"])

    def initialize(self, plots_df: DataFrame) -> "EditedWordFrequencies":
        """Store the unedited plots and their word counts, unless already initialized."""
        self.plots.initialize(plots_df)
        initial_df = word_frequencies(plots_df).withColumn(
            "initial_freq", F.col("freq")
        )
        self.counts.commit(initial_df, INITIAL_VERSION)
        return self

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.plots.apply(batch_df, INITIAL_VERSION + 1 + batch_id)
        deltas_df = self.plots.word_changes(version).select(
            "word", F.col("change").alias("freq"), F.lit(0).alias("initial_freq")
        )
        self.counts.commit(deltas_df, version)

    def read(self) -> DataFrame:
        return self.counts.read().filter(F.col("freq") > 0)


class TrendingWords(StreamingView):
    """Top words by week-over-week increase, as ``(week_start, place, word, freq, previous_freq)``.

    A batch of plots affects the rankings of its own weeks and the week after each. Only those are
    recomputed, from counts partitioned by week. Each week's ranking is stored as a single row, so
    upserting a shorter ranking leaves no stale entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: DataFrame,
        per_week: int = 20,
    ):
        super().__init__(spark, folder)
        self.stop_words = stop_words
        self.per_week = per_week
        self.counts = CounterTable(
            spark,
            self.path("counts"),
            "week_start date, word string, freq bigint",
            ["week_start", "word"],
            partition=F.unix_date("week_start"),
        )
        entry_type = (
            "struct<place: int, word: string, freq: bigint, previous_freq: bigint>"
        )
        self.lists = UpsertTable(
            spark,
            self.path("lists"),
            f"week_start date, risers array<{entry_type}>",
            ["week_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.filter(F.col("added_at").isNotNull())
        return dated_df.select(utc_week_start("added_at").alias("week_start"), "text")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = word_frequencies(
            batch_df, "week_start", stop_words=self.stop_words
        )
        self.counts.commit(batch_counts_df, batch_id)
        batch_weeks_df = self.counts.changes(batch_id).select("week_start").distinct()
        affected_df = batch_weeks_df.union(
            batch_weeks_df.select(F.date_add("week_start", 7))
        ).distinct()
        self.lists.commit(
            affected_df.join(self._risers(affected_df), "week_start", "left"), batch_id
        )

    def _risers(self, weeks_df: DataFrame) -> DataFrame:
        epoch_days = self.counts.partitions_of(weeks_df)
        counts_df = self.counts.read(
            partitions={*epoch_days, *(day - 7 for day in epoch_days)}
        )
        prev_week_df = counts_df.select(
            F.date_add("week_start", 7).alias("week_start"),
            "word",
            F.col("freq").alias("previous_freq"),
        )
        filtered_dfs = [
            df.join(weeks_df, "week_start", "left_semi")
            for df in (counts_df, prev_week_df)
        ]
        freq_delta = F.col("freq") - F.col("previous_freq")
        trending_df = sum_by_key(["week_start", "word"], *filtered_dfs).filter(
            freq_delta > 0
        )
        top_words_df = top_k(
            trending_df, ["week_start"], [freq_delta.desc(), "word"], self.per_week
        )
        entry_col = F.struct("place", "word", "freq", "previous_freq")
        return top_words_df.groupBy("week_start").agg(
            F.collect_list(entry_col).alias("risers")
        )

    def read(self) -> DataFrame:
        return self.lists.read().select("week_start", F.inline("risers"))
