"""Queries that run the operators with production parameters on a directory of corpus tables.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``,
each as ``<name>.parquet``. Large outputs, such as token ids and cleaned texts, are returned as
digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex.llm import chat
from plotlex.llm.decontamination import find_leaks
from plotlex.llm.encoders import vocabulary_path
from plotlex.llm.line_dedup import drop_common_lines
from plotlex.llm.near_duplicates import near_duplicate_groups
from plotlex.llm.packing import chunk_documents, pack
from plotlex.llm.quality import fit_quality
from plotlex.llm.secret_scan import ENTROPY_KIND, RULES, scan_secrets
from plotlex.llm.similar_vectors import near_duplicate_vectors
from plotlex.llm.token_counts import count_tokens
from plotlex.llm.toxicity import fit_toxicity
from plotlex.llm.training import in_fold
from plotlex.sources.tables import Tables

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

# Per classifier: (number of folds, held-out fold), and the score threshold for predicting 1.
QUALITY_HOLDOUT, QUALITY_FROM = (4, 2), 0.7
TOXICITY_HOLDOUT, TOXIC_FROM = (5, 0), 0.5


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns present in its files."""
    return spark.read.parquet(Tables(spark, tables_dir).path(name))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, tables_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with their CRC-32 checksum."""
    chunks = chunk_documents(
        docs, vocabulary_path(VOCABULARY_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    with_counts = count_tokens(
        read_table(spark, tables_dir, "documents"), vocabulary_path(VOCABULARY_FILE)
    )
    over_limit = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def chat_audit(turns: DataFrame) -> DataFrame:
    """Render conversations with the instruction template and return digests of the round trip."""
    template = chat.INSTRUCTION_TEMPLATE
    return chat.audit_round_trip(
        chat.render_segments(chat.build_segments(turns, template)), template
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, tables_dir, "quality", QUALITY_HOLDOUT)
    )
    return _select_predictions(model.score(docs), QUALITY_HOLDOUT, QUALITY_FROM)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the held-out fold."""
    scored = with_toxicity_score(read_table(spark, tables_dir, "documents"), tables_dir)
    return _select_predictions(scored, TOXICITY_HOLDOUT, TOXIC_FROM)


def with_toxicity_score(docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``score`` from a toxicity model fitted on ``docs`` and the labels in ``tables_dir``."""
    labels = _read_training_labels(
        docs.sparkSession, tables_dir, "toxic", TOXICITY_HOLDOUT
    )
    return fit_toxicity(docs, labels).score(docs)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule-based spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    rule_kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count_spans, rule_kinds),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(ENTROPY_KIND),
    )


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents (five-word shingles, Jaccard similarity >= 0.75)."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group (cosine similarity >= 0.95)."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents containing a verbatim or edited benchmark item, with the item and position."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a digest of the rest."""
    cleaned = drop_common_lines(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


COMMON_LINES_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM numbered)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc, doc_id"""


def _read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~in_fold(*holdout))


def _select_predictions(
    scored: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*holdout).alias("held_out"), "score", predicted
    )
