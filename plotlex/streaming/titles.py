"""Incremental join of titles and cast from two independent streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex.operators import groups
from plotlex.sources.dump import ACTOR_FIELDS, TITLE_FIELDS, parse_tsv
from plotlex.sources.versioned import AppendTable, CounterTable, UpsertTable, key_bucket
from plotlex.streaming.view import StreamingView


def union_input_lines(movie_lines: DataFrame, character_lines: DataFrame) -> DataFrame:
    """Union both inputs into the ``(line, input_name)`` rows consumed by :class:`TitleCastLines`."""
    return movie_lines.withColumn("input_name", F.lit("movie_lines")).unionByName(
        character_lines.withColumn("input_name", F.lit("character_lines"))
    )


class TitleCastLines(StreamingView):
    """Full outer join as ``(id, n_titles, n_actors, joined)``, regardless of arrival order.

    A stream-stream outer join would require a watermark and drop late data. Instead, value counts
    are kept in a state table, and each batch recomputes the output only for its own ids. That
    table is hashed by id into ``n_buckets`` partitions, and a batch reads only the affected ones.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = 32):
        super().__init__(spark, folder)
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), "input_name string, line string"
        )
        self.values = CounterTable(
            spark,
            self.path("values"),
            "id string, tag int, val string, copies bigint",
            ["id", "tag", "val"],
            key_bucket("id", n_buckets),
        )
        self.lines = UpsertTable(
            spark,
            self.path("lines"),
            "id string, n_titles bigint, n_actors bigint, joined string",
            ["id"],
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_movie = F.col("input_name") == "movie_lines"
        titles = parse_tsv(batch_df.filter(is_movie), TITLE_FIELDS)
        actors = parse_tsv(batch_df.filter(~is_movie), ACTOR_FIELDS)
        self.quarantine.commit(
            union_input_lines(titles.malformed(), actors.malformed()), batch_id
        )

        tagged_df = groups.tagged_union(titles.rows(), actors.rows())
        self.values.commit(groups.count_values(tagged_df), batch_id)

        changed_ids_df = self.values.changes(batch_id).select("id").distinct()
        candidates_df = self.values.read(
            partitions=self.values.partitions_of(changed_ids_df)
        )
        lines_df = groups.concat_by_key(
            candidates_df.join(changed_ids_df, "id", "left_semi")
        )
        renamed_df = lines_df.withColumnsRenamed(
            {"n_left": "n_titles", "n_right": "n_actors"}
        )
        self.lines.commit(renamed_df, batch_id)

    def read(self) -> DataFrame:
        return self.lines.read()
