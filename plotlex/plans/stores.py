"""A plot table that supports upserts, and an index maintained incrementally from it.

Both are versioned tables, so updates write only the changed rows and commit atomically.
Version n of the index reflects version n of the plots. If a job fails between the two
commits, the next :meth:`IndexStore.follow` call brings the index up to date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex.operators.portions import repartition_if_large
from plotlex.operators.postings import collect_postings, posting_blocks
from plotlex.operators.ranking import first_per_group
from plotlex.operators.tokens import word_rows
from plotlex.sources import paths
from plotlex.sources.versioned import CounterTable, UpsertTable, key_bucket

# Deleted plots remain as tombstones so that an older, late-arriving edit cannot restore them.
# The old_ columns hold the pre-edit values so that their word counts can be subtracted.
_PLOT_SCHEMA = (
    "plot_id bigint, movie_id bigint, text string, deleted boolean,"
    " edit_id bigint, edited_at timestamp, old_movie_id bigint, old_text string"
)

INITIAL_VERSION = 0


class PlotStore:
    """Plot table updated from an edit feed, using last-write-wins on ``(edited_at, edit_id)``.

    Plots are bucketed by id into ``n_buckets`` partitions. A merge reads only the affected ones.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 32):
        bucket = key_bucket("plot_id", n_buckets)
        self.table = UpsertTable(spark, path, _PLOT_SCHEMA, ["plot_id"], bucket)

    def initialize(self, plots: DataFrame) -> None:
        """Write the initial snapshot of the plots. Does nothing if it already exists."""
        null_columns = dict.fromkeys(
            ["edit_id", "edited_at", "old_movie_id", "old_text"], F.lit(None)
        )
        self.table.commit(
            plots.withColumns(null_columns | {"deleted": F.lit(False)}), INITIAL_VERSION
        )

    def apply(self, edits: DataFrame, version: int | None = None) -> int:
        """Upsert edits as ``version`` (default: the next version) and return the version number.

        Edits may be duplicated, late or out of order, within or across batches. An edit that is
        not newer than the stored row is ignored.
        """
        if version is None:
            version = max(self.table.versions(), default=INITIAL_VERSION) + 1
        latest_edits = first_per_group(
            edits, ["plot_id"], [F.desc("edited_at"), F.desc("edit_id")]
        )
        sequence_key = F.struct("edited_at", "edit_id")
        stored_df = self.table.read(partitions=self.table.partitions_of(edits))
        edited_ids = edits.select("plot_id")
        # A broadcast semi-join drops unedited texts before the shuffle; a shuffle join would not.
        if _is_broadcastable(edited_ids):
            stored_df = stored_df.join(edited_ids, "plot_id", "left_semi")
        previous_df = stored_df.select(
            "plot_id",
            F.when(F.col("edit_id").isNotNull(), sequence_key).alias("old_stamp"),
            F.col("movie_id").alias("old_movie_id"),
            F.col("text").alias("old_text"),
        )
        upserts_df = latest_edits.join(previous_df, "plot_id", "left").filter(
            F.col("old_stamp").isNull() | (sequence_key > F.col("old_stamp"))
        )
        text = F.when(~F.col("deleted"), F.col("text"))
        self.table.commit(upserts_df.withColumn("text", text), version)
        return version

    def plots(self) -> DataFrame:
        """Return ``(plot_id, movie_id, text, last_edit_id)`` for all non-deleted plots."""
        active_df = self.table.read().filter(~F.col("deleted"))
        last_edit_id = F.col("edit_id").alias("last_edit_id")
        return active_df.select("plot_id", "movie_id", "text", last_edit_id)

    def word_changes(self, version: int, *group_cols: str) -> DataFrame:
        """Return a version's net word count deltas as ``(word, *group_cols, change)``.

        Only texts changed in that version are tokenized. ``group_cols`` may be ``"movie_id"``.
        """
        added = ("movie_id", "text", F.lit(1))
        removed = ("old_movie_id", "old_text", F.lit(-1))
        stacked = F.stack(F.lit(2), *added, *removed).alias("movie_id", "text", "sign")
        texts = (
            self.table.changes(version)
            .select(stacked)
            .filter(F.col("text").isNotNull())
        )
        signed_words = word_rows(
            repartition_if_large(texts, *group_cols, "text") if group_cols else texts,
            *group_cols,
            "sign"
        )
        deltas = signed_words.groupBy("word", *group_cols).agg(
            F.sum("sign").alias("change")
        )
        return deltas.filter(F.col("change") != 0)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


class IndexStore:
    """An inverted index, stored as term frequencies so that row size is independent of corpus size."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, movie_id bigint, tf bigint"
        self.table = CounterTable(spark, path, schema, ["word", "movie_id"])

    def follow(self, plot_store: PlotStore) -> None:
        """Apply every version of the plot table that has not been indexed yet."""
        for version in sorted(
            set(plot_store.table.versions()) - set(self.table.versions())
        ):
            changes = plot_store.word_changes(version, "movie_id")
            self.table.commit(changes.withColumnRenamed("change", "tf"), version)

    def postings(self) -> DataFrame:
        """Return ``(word, n_movies, postings)`` with each word's full posting list."""
        return collect_postings(self.table.amounts(), summed=False)

    def blocks(self) -> DataFrame:
        """Return ``(word, block, n_movies, postings)`` with posting lists split by id range."""
        return posting_blocks(self.table.amounts(), summed=False)


def update_index(base_dir: str, plots: DataFrame, edits: DataFrame) -> IndexStore:
    """Apply edits to the plot table and index in ``base_dir``, seeded from ``plots`` on first use."""
    spark = edits.sparkSession
    store = PlotStore(spark, paths.join(base_dir, "plots"))
    index = IndexStore(spark, paths.join(base_dir, "index"))
    store.initialize(plots)
    index.follow(store)
    store.apply(edits)
    index.follow(store)
    return index
