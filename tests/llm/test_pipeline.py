"""Test the pipeline end to end on a synthetic corpus, and each query on empty tables."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plotlex.llm import queries
from plotlex.sources.scratch import materialize
from tests.llm.corpus import WORDS, apply_random_edits
from tests.odd_tables import to_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def write_tables(folder, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(
    spark, cluttered, tmp_path, library_ids
):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(WORDS[:200], k=n_words))

    benchmark_item = make_text(30)
    footer = make_text(60)
    clean_texts = {n: make_text(100) for n in range(100)} | {
        100: None,
        101: "",
        102: make_text(20_000),
    }
    texts = clean_texts | {n: f"{clean_texts[n]}\n{footer}" for n in range(12)}
    texts |= {n: f"{make_text(50)} idiot {make_text(50)}" for n in range(200, 240)} | {
        240: "you 1d10t"
    }
    # Document 300 becomes a near-duplicate of document 0 only after the footer is removed.
    texts |= {
        300: apply_random_edits(rng, clean_texts[0], 1),
        301: clean_texts[50],
        400: f"{make_text(80)} {apply_random_edits(rng, benchmark_item, 3)}",
    }
    labels = [(n, 1, int(n >= 200)) for n in texts if n < 240]
    folder = write_tables(tmp_path, labels=labels, benchmark=[(1, benchmark_item)])

    id_text_pairs = [*texts.items(), (60, texts[60]), (None, "no id")]
    rows = [
        (n, text, None, "made up", text and len(text) or 0) for n, text in id_text_pairs
    ]
    docs_df, dirty_ids_after_stage = cluttered(rows, SCHEMAS["documents"]), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dirty_ids_after_stage[name] = {row.doc_id for row in docs_df.collect()} - {
            None,
            *clean_texts,
        }
    assert list(dirty_ids_after_stage.values()) == [
        {300, 301, 400},
        {300, 301, 400},
        {400},
        set(),
    ]

    expected_texts = clean_texts | {None: "no id"}
    final_rows = docs_df.collect()
    assert (
        len(final_rows) == len(expected_texts)
        and {row.doc_id: row.text for row in final_rows} == expected_texts
    )
    assert all(
        row.n_chars == len(row.text or "") and set(row[5:]) == {"extra"}
        for row in final_rows
    )
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, folder)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(library_ids(text)) + 1 for n, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.token_counts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.text_duplicates,
        queries.embedding_duplicates,
        queries.benchmark_leaks,
        queries.common_lines,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
