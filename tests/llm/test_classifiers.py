"""Test the quality and toxicity classifiers on held-out documents.

The insults and their obfuscated variants are synthetic.
"""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from plotlex.llm import deobfuscation, quality, queries
from plotlex.llm.deobfuscation import Decoder, deobfuscate
from plotlex.llm.toxicity import fit_toxicity
from plotlex.llm.training import labelled_sample, sigmoid
from plotlex.llm.words import WHITESPACE_TO_SPACE, Words, hash_slots
from tests.compare import collect_rows, collect_sorted_rows, read_table_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, WORDS, prose
from tests.odd_tables import to_arrow_table

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["idiot", "moron", "loser", "stupid"]

# Synthetic obfuscated spellings, each mapped to the original word.
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "m0r0n": "moron",
    "l o s e r": "loser",
    "s.t.u.p.i.d": "stupid",
    "$tuuuupid": "stupid",
    "m-0-r-0-n": "moron",
    "loooo53rrr": "loser",
    "i*d*i*o*t": "idiot",
    "m/o/r/o/n": "moron",
    "l  o  s  e  r": "loser",
    "s - t - u - p - i - d": "stupid",
    "i. d. 1. o. t": "idiot",
    "iidiioot": "idiot",
    "mmoorroonn": "moron",
    "m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n": "moron",
    "\N{CYRILLIC CAPITAL LETTER DZE}tup1d": "stupid",
    "IDIO\N{CYRILLIC CAPITAL LETTER TE}": "idiot",
}


@pytest.fixture(scope="module")
def toxicity(frame):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        words = rng.choices(WORDS[:300], k=40) + rng.choices(
            INSULTS, k=is_toxic * rng.randint(1, 2)
        )
        return " ".join(rng.sample(words, len(words)))

    docs_df = frame([(n, make_text(n % 4 == 0)) for n in range(600)], DOCS_SCHEMA)
    return fit_toxicity(
        docs_df, frame([(n, int(n % 4 == 0)) for n in range(600)], LABELS_SCHEMA)
    )


def test_deobfuscate_restores_insults_and_preserves_plain_text(frame, toxicity):
    plain_cases = {
        None: "",
        "Call 555-0134, it costs $5!": "call 555-0134, it costs $5!",
    }
    plain_cases |= {text: text for text in ("сорок метров", "και το νερό")}
    cases = {
        f"You {obfuscated}!": f"you {original}!"
        for obfuscated, original in OBFUSCATED_INSULTS.items()
    } | plain_cases
    restored_df = deobfuscate(frame(enumerate(cases), DOCS_SCHEMA), toxicity.characters)
    assert dict(collect_rows(restored_df.select("text", "restored"))) == cases


@pytest.mark.parametrize("observed", ["1d10t", "l.o.5.e.r", "st*p1ddd", "a 1 b", "6|4"])
def test_viterbi_finds_minimum_cost_path(toxicity, observed):
    def path_cost(path) -> float:
        decoded = "".join(arc[0] for arc in path)
        counts = np.zeros(len(toxicity.characters), np.int64)
        deobfuscation._count_character_ngrams([decoded.encode()], counts)
        symbols = [
            deobfuscation._BOUNDARY,
            *(arc[1] for arc in path if arc[0]),
            deobfuscation._BOUNDARY,
        ]
        n_empty_words = sum(
            a == b == deobfuscation._BOUNDARY for a, b in zip(symbols, symbols[1:])
        )
        counts[deobfuscation._WORD_START_CONTEXT << 5 | deobfuscation._BOUNDARY] = (
            n_empty_words
        )
        ngram_indices = np.flatnonzero(counts)
        return (
            sum(arc[2] for arc in path)
            + counts[ngram_indices] @ toxicity.characters[ngram_indices]
        )

    lattice = [
        deobfuscation._candidate_arcs(b, a == b)
        for a, b in zip(" " + observed, observed)
    ]
    expected = "".join(arc[0] for arc in min(product(*lattice), key=path_cost))
    assert Decoder(toxicity.characters)._viterbi(observed.encode()).decode() == expected


def test_detects_obfuscated_insults_in_short_and_long_texts(cluttered, toxicity):
    rng = random.Random(2)
    clean = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(WORDS[:300], k=n)) for n in (5, 50, 100_000)),
    ]
    abusive = [f"{clean[-2]} {word}" for word in OBFUSCATED_INSULTS] + [
        f"{clean[-1]} 1d10t"
    ]
    scored_df = toxicity.score(
        cluttered([(None, text) for text in clean + abusive], DOCS_SCHEMA)
    )
    predictions = [row.score >= 0.5 for row in scored_df.collect()]
    assert predictions == [False] * len(clean) + [True] * len(abusive)


@pytest.mark.parametrize(
    ("fit", "of_words"), [(fit_toxicity, 1 / 3), (quality.fit_quality, 0.5)]
)
def test_model_fitted_without_labels_returns_prior(frame, fit, of_words):
    docs_df = frame([(1, "some words")], DOCS_SCHEMA)
    scored_df = fit(docs_df, frame([], LABELS_SCHEMA)).score(docs_df)
    assert scored_df.first().score == pytest.approx(of_words, abs=0.02)


def test_labelled_sample_is_bounded_and_skips_invalid_labels(frame):
    docs_df = frame(
        [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, "e"), (5, None), (None, "f")],
        DOCS_SCHEMA,
    )
    labels_df = frame(
        [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (5, 1), (None, 1)], LABELS_SCHEMA
    )
    assert collect_sorted_rows(labelled_sample(docs_df, labels_df, 9).drop("draw")) == [
        (0, "e"),
        (1, "a"),
    ]
    assert labelled_sample(docs_df, labels_df, 1).count() <= 1


def test_quality_model_trains_on_edge_case_rows(cluttered, frame, large_scale):
    rng = random.Random(3)

    def make_text(is_high_quality: bool, n_words: int = 40) -> str:
        low_quality_texts = [
            prose(rng, n_words).upper().replace(" ", "!! "),
            f"{rng.choice(WORDS)} " * n_words,
        ]
        return prose(rng, n_words) if is_high_quality else rng.choice(low_quality_texts)

    rows = [
        (n, make_text(n % 2 == 1, rng.choice([10, 40, 200, 1_000]))) for n in range(400)
    ]
    rows += [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:4], 400)] + [
        rows[0],
        (None, "no id"),
    ]
    labels_df = frame([(n, n % 2) for n in range(404)], LABELS_SCHEMA, large_scale)
    model = quality.fit_quality(cluttered(rows, DOCS_SCHEMA, large_scale), labels_df)

    eval_texts = [
        make_text(True),
        make_text(False),
        make_text(True, 40_000),
        make_text(False, 40_000),
        *EDGE_CASE_TEXTS[:4],
    ]
    scores = [
        row.score
        for row in model.score(
            cluttered(enumerate(eval_texts * 2), DOCS_SCHEMA)
        ).collect()
    ]
    assert [score >= 0.7 for score in scores[:4]] == [True, False, True, False]
    assert scores[4:8] == [0] * 4 and scores[:8] == scores[8:]


def test_words_in_similar_contexts_have_similar_vectors(frame):
    rng = random.Random(4)
    sentences = ["pet cat purrs", "pet kitten purrs", "fast car honks"]
    vectors = quality.fit_word_vectors(
        frame(enumerate(sentences * 20 + [prose(rng, 20_000)]), DOCS_SCHEMA)
    )
    cat, kitten, car = vectors[
        hash_slots(
            Words([b"cat kitten car"], WHITESPACE_TO_SPACE).hashes(), len(vectors)
        )
    ]
    assert cat @ kitten > cat @ car + 0.2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    ("query", "column", "n_folds", "fold"),
    [(queries.quality_scores, 1, 4, 2), (queries.toxicity_scores, 2, 5, 0)],
)
class TestOnSampleDocuments:
    def test_classifies_held_out_documents(
        self, spark, data_dir, query, column, n_folds, fold
    ):
        folder = str(data_dir / "sf0.1")
        true_labels = {row[0]: row[column] for row in read_table_rows(folder, "labels")}
        rows = query(spark, folder).collect()
        for row in rows:
            assert row.held_out == (
                zlib.crc32(str(row.doc_id).encode()) % n_folds == fold
            )
            assert 0 <= row.score <= 1
        confusion_matrix = Counter(
            (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
        )
        # Exclude six held-out documents that are labelled toxic but contain only non-abusive junk.
        false_negatives = confusion_matrix[1, 0] - (
            6 if query is queries.toxicity_scores else 0
        )
        assert (
            confusion_matrix[1, 1] >= 19 * false_negatives
            and confusion_matrix[0, 0] >= 49 * confusion_matrix[0, 1]
        )

    def test_held_out_labels_do_not_leak_into_training(
        self, spark, data_dir, tmp_path, query, column, n_folds, fold
    ):
        folder = data_dir / "sf0.001"
        labels = [list(row) for row in read_table_rows(str(folder), "labels")]
        for row in labels:
            row[column] ^= zlib.crc32(str(row[0]).encode()) % n_folds == fold
        flipped_labels = to_arrow_table(labels, "doc_id bigint, quality int, toxic int")
        pq.write_table(flipped_labels, tmp_path / "labels.parquet")
        pq.write_table(
            pq.read_table(folder / "documents.parquet"), tmp_path / "documents.parquet"
        )
        assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
            query(spark, str(folder))
        )
