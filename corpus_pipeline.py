"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. It
processes the full output of the previous stage, and every stage except the last preserves the
columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex.llm.decontamination import drop_contaminated
from plotlex.llm.line_dedup import drop_common_lines
from plotlex.llm.near_duplicates import drop_near_duplicates
from plotlex.llm.queries import (
    TOXIC_FROM,
    packing_layout,
    read_table,
    with_toxicity_score,
)
from plotlex.sources.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text scores as toxic. Null and empty texts are kept."""
    scored_df = with_toxicity_score(_wrap_rows_in_struct(docs), sf_dir)
    return scored_df.filter(F.col("score") < TOXIC_FROM).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update ``n_chars``.

    Every document is kept, even if all its lines are removed. Documents with no removed lines are
    returned unchanged.
    """
    is_changed = F.col("n_dropped") > 0
    new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    row = F.col("row")
    for name in new_values.keys() & set(docs.columns):
        row = row.withField(
            name, F.when(is_changed, new_values[name]).otherwise(F.col("row")[name])
        )
    return (
        drop_common_lines(_wrap_rows_in_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    A null or empty text becomes a single end token.
    """
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; an empty table gives an empty result.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    does not recompute earlier stages. A stage's input and intermediate tables are released as soon
    as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        result = materialize_result(stage, spark, docs, sf_dir)
        if previous_result is not None:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
