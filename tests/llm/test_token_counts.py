"""Test chunked and cached tokenization against the tokenizer libraries' full-text output."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plotlex.llm import encoders, queries
from plotlex.llm.encoders import ids_to_bytes, load_encoder, vocabulary_path
from plotlex.llm.token_counts import _Chunking, count_tokens, encode_in_chunks
from tests.compare import collect_rows, collect_sorted_rows, read_table_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    *"aZé.,' \n7",
    "   ",
    "word ",
    "'re",
    "x" * 90,
    "́" * 30,
]


def make_adversarial_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice([*FRAGMENTS, prose(rng, 12), prose(rng, 30)]) for _ in range(120)
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize(("chunk", "overlap"), [(40, 1), (200, 16), (300, 128)])
def test_chunked_encoding_matches_full_text_encoding(name, chunk, overlap):
    path = vocabulary_path(name)
    texts = [make_adversarial_text(seed) for seed in range(6)]
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokenizer = Tokenizer.from_file(path)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    for text, ids in zip(texts, expected):
        encoded_chunks = list(
            encode_in_chunks(load_encoder(path), text, chunk, overlap)
        )
        assert sum(encoded_chunks, []) == ids
        assert len(encoded_chunks) > 3


@pytest.mark.parametrize("middle", ["ab" * 3_000, " " * 5_000, "!?" * 2_000])
def test_overlap_expands_across_text_without_word_boundaries(
    word_vocabulary, library_ids, middle
):
    text = f"{make_adversarial_text(1)} {middle} {make_adversarial_text(2)}"
    assert sum(
        encode_in_chunks(load_encoder(word_vocabulary), text, 100, 8), []
    ) == library_ids(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(FRAGMENTS) | st.text(st.characters(codec="latin-1")) | st.text()
    )
)
def test_cached_encoding_matches_reference_tokenizer(
    word_vocabulary, library_ids, parts
):
    texts = ["".join(parts), *parts]
    expected = [ids_to_bytes(library_ids(text)) for text in texts]
    assert (
        load_encoder(word_vocabulary).ids([text.encode() for text in texts]) == expected
    )


def test_cache_eviction_does_not_change_token_ids(
    word_vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(encoders, "_REMEMBERED_WORDS", 10)
    text = make_adversarial_text(3).title()
    encoder = encoders.JsonEncoder(word_vocabulary)
    assert encoder.ids([text.encode()]) == [ids_to_bytes(library_ids(text))]


def test_vectorized_bpe_tie_breaking_matches_reference_tokenizer(
    word_vocabulary, library_ids
):
    rng = random.Random(6)
    encoder = load_encoder(word_vocabulary)
    alphabets = ["a", "ha", "loé", "etaoinsr", encoders._PLAIN_LETTERS] * 2_000
    words = [
        "".join(rng.choices(letters, k=rng.randrange(30))) for letters in alphabets
    ]
    assert encoder._words is not None
    assert encoder.ids(list(map(str.encode, words))) == [
        ids_to_bytes(library_ids(w)) for w in words
    ]


def test_counts_tokens_for_each_edge_case_row(cluttered, word_vocabulary, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (50, prose(random.Random(1), 40_000)),
    ]
    counts_df = count_tokens(cluttered(rows, DOCS_SCHEMA), word_vocabulary)
    assert collect_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "_added")
    ) == [
        (doc_id, len((text or "").encode()), len(library_ids(text)), "extra")
        for doc_id, text in rows
    ]


def test_counts_oversized_texts_across_tasks(
    cluttered, large_scale, word_vocabulary, library_ids
):
    long_word_text = (
        f"{make_adversarial_text(1)} {'ab' * 400} {make_adversarial_text(2)}"
    )
    chunk_boundary_texts = [
        prose(random.Random(2), 400)[:length] for length in (1_199, 1_200, 1_201)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        make_adversarial_text(3),
        make_adversarial_text(3),
        long_word_text,
        "x" * 900,
        *chunk_boundary_texts,
    ]
    rows = [
        *enumerate(texts),
        (None, make_adversarial_text(4)),
        (None, make_adversarial_text(4)),
    ]
    counts_df = count_tokens(
        cluttered(rows, DOCS_SCHEMA, large_scale), word_vocabulary, 400, 400, 40
    )
    assert Counter(
        collect_rows(counts_df.select("doc_id", "n_bytes", "n_tokens", "key"))
    ) == Counter(
        (doc_id, len((text or "").encode()), len(library_ids(text)), "extra")
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunks_merge_across_tasks_unless_word_spans_overlap(frame, name):
    path = vocabulary_path(name)
    text = prose(random.Random(5), 3_000)
    texts_df = frame(
        [("prose", text), ("unbroken", text + "ab" * 900)], "key string, text string"
    )
    counts_df = _Chunking(path, stride=500, overlap=150).counts(texts_df)
    assert collect_rows(counts_df) == [
        ("prose", len(load_encoder(path).with_offsets(text).ids))
    ]


def test_sample_documents_match_reference_tokenizer(spark, sample, library_ids):
    documents = read_table_rows(sample.folder, "documents")
    sizes = [
        (row[0], len(row[1].encode()), len(library_ids(row[1]))) for row in documents
    ]
    expected = sorted((*size, size[2] > 2048) for size in sizes)
    assert collect_sorted_rows(queries.token_counts(spark, sample.folder)) == expected
