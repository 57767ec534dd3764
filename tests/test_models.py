"""Tests for models using brute-force references, held-out movies and planted topics."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from plotlex.models import genres, years
from plotlex.models.topics import learn_topics
from plotlex.operators.counts import term_frequencies
from tests import plain
from tests.compare import collect_rows, collect_sorted_rows, read_table_rows
from tests.odd_tables import ROWS

SUBJECTS = ["sea", "war", "love", "space"]


def reference_naive_bayes(
    counts: dict[int, Counter], labels: dict[int, set]
) -> dict[int, tuple]:
    example_counts = Counter()
    genre_word_counts = defaultdict(Counter)
    for movie_id, words in counts.items():
        for genre in labels.get(movie_id, ()):
            example_counts[genre] += 1
            genre_word_counts[genre].update(words)
    vocabulary = set().union(*genre_word_counts.values())
    smoothed_totals = {
        genre: words.total() + len(vocabulary)
        for genre, words in genre_word_counts.items()
    }
    predictions = {}
    for movie_id in counts.keys() - labels.keys():
        known_words = [
            word for word in counts[movie_id].elements() if word in vocabulary
        ]
        log_scores = {
            genre: math.log(n)
            + sum(
                math.log((genre_word_counts[genre][word] + 1) / smoothed_totals[genre])
                for word in known_words
            )
            for genre, n in example_counts.items()
        }
        best_genre = min(
            log_scores, key=lambda genre: (-round(log_scores[genre], 9), genre)
        )
        predictions[movie_id] = best_genre, 1 / sum(
            math.exp(score - log_scores[best_genre]) for score in log_scores.values()
        )
    return predictions


def test_saved_naive_bayes_model_scores_new_plots(spark, frame, tmp_path):
    counts_df = term_frequencies(
        frame(plain.make_plot_rows(["ship sea", "gun"]), "plots")
    )
    labels_df = frame(
        [(0, ["Sea", "Sail"]), (1, ["War"])], "movie_id bigint, genres array<string>"
    )
    genres.NaiveBayes.fit(counts_df, labels_df, str(tmp_path))
    new_counts_df = term_frequencies(
        frame(plain.make_plot_rows(["gun", "ship", "unheard"]), "plots")
    )
    assert collect_sorted_rows(
        genres.NaiveBayes.load(spark, str(tmp_path)).predict(new_counts_df)
    ) == [
        (0, "War", pytest.approx(0.5 / 0.9)),
        (1, "Sail", pytest.approx(0.4 / 1.05)),
        (2, "Sail", pytest.approx(1 / 3)),
    ]


def compute_roc_auc(scores: pd.DataFrame) -> float:
    n_positives = scores["actual"].sum()
    rank_sum = scores["score"].rank()[scores["actual"]].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scores) - n_positives)
    )


def test_genre_tagger_meets_auc_threshold_on_held_out_movies(spark, sample, tmp_path):
    counts_df = term_frequencies(sample["plots"])
    scores = genres.score_held_out_genres(
        counts_df, sample["movies"], str(tmp_path)
    ).toPandas()
    labels = plain.group_genres_by_movie(read_table_rows(sample.folder, "movies"))
    movie_ids = (
        labels.keys()
        & plain.count_words_by_movie(read_table_rows(sample.folder, "plots")).keys()
    )
    training_genres = set().union(
        *[labels[movie_id] for movie_id in movie_ids if movie_id % 5]
    )
    assert sorted(zip(scores["movie_id"], scores["genre"], scores["actual"])) == sorted(
        (movie_id, genre, genre in labels[movie_id])
        for movie_id in movie_ids
        for genre in training_genres
        if movie_id % 5 == 0
    )
    assert scores["score"].between(0, 1).all()
    two_class_groups = [
        group for _, group in scores.groupby("genre") if group["actual"].nunique() == 2
    ]
    weighted_auc_sum = sum(
        compute_roc_auc(group) * group["actual"].sum() for group in two_class_groups
    )
    assert (
        weighted_auc_sum / sum(group["actual"].sum() for group in two_class_groups)
        >= 0.8
    )

    reloaded_scores = (
        genres.GenreTagger.load(spark, str(tmp_path)).predict(counts_df).toPandas()
    )
    merged = scores.merge(reloaded_scores, how="left", on=["movie_id", "genre"])
    assert merged["score_x"].tolist() == pytest.approx(merged["score_y"].tolist())


def test_year_model_beats_median_baseline(spark, sample, tmp_path):
    counts_df = term_frequencies(sample["plots"])
    estimates = years.estimate_years(
        counts_df, sample["movies"], str(tmp_path)
    ).toPandas()
    assert estimates["predicted_year"].between(1900, 2030).all()
    actual, predicted = (
        estimates.dropna()[name] for name in ("release_year", "predicted_year")
    )
    assert actual.rank().corr(predicted.rank()) >= 0.5
    assert (actual - predicted).abs().mean() <= 0.9 * (
        actual - actual.median()
    ).abs().mean()

    reloaded_estimates = dict(
        collect_rows(years.YearModel.load(spark, str(tmp_path)).predict(counts_df))
    )
    assert estimates["movie_id"].map(reloaded_estimates).tolist() == pytest.approx(
        estimates["predicted_year"].tolist()
    )


@pytest.mark.parametrize(
    "evaluate", [genres.score_held_out_genres, years.estimate_years]
)
def test_held_out_labels_do_not_leak_into_training(
    frame, large_scale, tmp_path, evaluate
):
    counts_df = term_frequencies(frame(ROWS["plots"], "plots", large_scale))
    relabelled_movies = [
        (
            (
                movie_id,
                title,
                year and 1234,
                labels and [label and "Other" for label in labels],
            )
            if movie_id % 5 == 0
            else (movie_id, title, year, labels)
        )
        for movie_id, title, year, labels in ROWS["movies"]
    ]
    first, second = (
        collect_sorted_rows(
            evaluate(
                counts_df, frame(movies, "movies", large_scale), str(tmp_path)
            ).drop("actual", "release_year")
        )
        for movies in (ROWS["movies"], relabelled_movies)
    )
    assert first and all(math.isfinite(row[-1]) for row in first)
    assert first == [(*row[:-1], pytest.approx(row[-1])) for row in second]


def test_models_handle_empty_training_set(frame, tmp_path):
    counts_df = term_frequencies(frame(plain.make_plot_rows(["a b", "c"]), "plots"))
    empty_movies_df = frame([], "movies")
    assert (
        collect_rows(
            genres.fill_missing_genres(
                counts_df, empty_movies_df, str(tmp_path / "genres")
            )
        )
        == []
    )
    estimates = collect_rows(
        years.estimate_years(counts_df, empty_movies_df, str(tmp_path / "years"))
    )
    assert [math.isfinite(row[2]) for row in estimates] == [True, True]


@pytest.fixture(scope="module")
def planted(frame):
    """Return term frequencies of synthetic plots, where movie n is mostly about subject n % 4."""
    rng = random.Random(9)

    def generate_plot(subject: str) -> str:
        stems = rng.choices([subject, "any"], [2, 1], k=40)
        return " ".join(f"{stem}_{rng.randrange(30)}" for stem in stems)

    return term_frequencies(
        frame(plain.make_plot_rows(map(generate_plot, SUBJECTS * 60)), "plots")
    )


def subject_of(word: str) -> str:
    return word.split("_")[0]


def test_topics_recover_planted_subjects(planted, tmp_path):
    mixtures = (
        learn_topics(planted, str(tmp_path), n_topics=6).labelled_mixtures().toPandas()
    )
    assert mixtures.groupby("movie_id")["share"].sum().tolist() == pytest.approx(
        [1] * 240
    )
    dominant_topics = mixtures.sort_values("share").groupby("movie_id").last()
    for movie_id, words in dominant_topics["topic_words"].items():
        assert (
            Counter(map(subject_of, words)).most_common(1)[0][0]
            == SUBJECTS[movie_id % 4]
        )


def test_topics_recover_subjects_from_rare_words_in_large_vocabulary(frame, tmp_path):
    # 21,000 words appear in seven movies each, so all rank above the subject words by
    # document frequency.
    rng = random.Random(3)
    common_text = " ".join(f"any_{n}" for n in range(21_000))
    texts = [
        " ".join(f"{stem}_{n}" for n in rng.sample(range(30), 24))
        for stem in SUBJECTS * 6
    ]
    plots_df = frame(
        plain.make_plot_rows([*texts, *(f"{common_text} any_x{n}" for n in range(7))]),
        "plots",
    )
    topics = learn_topics(
        term_frequencies(plots_df), str(tmp_path), n_topics=8, passes=4
    )
    dominant_topics = (
        topics.labelled_mixtures()
        .toPandas()
        .sort_values("share")
        .groupby("movie_id")
        .last()
    )
    assert [
        subject_of(words[0]) for words in dominant_topics["topic_words"]
    ] == SUBJECTS * 6 + ["any"] * 7
    assert topics.words.select("word").distinct().count() == 21_000 + 7 + 4 * 30
