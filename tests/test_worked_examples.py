"""Query tests on small synthetic tables with hand-computed expected results."""

from math import hypot, log

import pytest
from pytest import approx

from plotlex.queries import all_queries
from plotlex.sources.tables import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.odd_tables import write_all_tables

# Term frequencies without the stop word "the":
# movie 1: cat=3, dog=1; movie 2: dog=1, bird=1; movie 3: bird=3.
PLOTS = [
    (1, "The Cat, the cat-dog."),
    (1, "cat"),
    (2, "dog bird"),
    (3, "Bird bird bird"),
    (4, "the"),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, plots=PLOTS, **overrides) -> list[tuple]:
        plot_rows = [(plot_id, *plot, None) for plot_id, plot in enumerate(plots)]
        tables = (
            dict.fromkeys(SCHEMAS, [])
            | {"plots": plot_rows, "stop_words": [("the",)]}
            | overrides
        )
        return collect_sorted_rows(
            all_queries()[name].run(spark, write_all_tables(tmp_path, tables))
        )

    return run_query


def test_boolean_search(result):
    searches = [
        (1, "DOG dog", None),
        (2, "cat the", None),
        (3, "bird", "x, dog"),
        (4, "...", None),
    ]
    expected = [(1, 1, 1), (1, 2, 1), (2, 1, 5), (3, 3, 3)]
    assert result("search_boolean", saved_searches=searches) == expected


def test_ranked_search(result):
    # The three movies have 4, 2 and 3 words; each query term has a document frequency of 2.
    idf = log(1 + 1.5 / 2.5)
    movies = [(2, "b", None, None), (2, "Z", None, None)]
    assert result(
        "search_ranked", saved_searches=[(1, "the dog bird", "dog")], movies=movies
    ) == [
        (1, 1, 2, approx(2 * idf * 2.2 / 1.9), "Z"),
        (1, 2, 3, approx(idf * 6.6 / 4.2), None),
        (1, 3, 1, approx(idf * 2.2 / 2.5), None),
    ]


def test_tfidf_weights(result):
    cat_weight, dog_weight = 3 * log(4), log(2.5)
    assert result("tfidf_weights") == [
        (1, "cat", 3, approx(cat_weight / hypot(cat_weight, dog_weight))),
        (1, "dog", 1, approx(dog_weight / hypot(cat_weight, dog_weight))),
        (2, "bird", 1, approx(0.5**0.5)),
        (2, "dog", 1, approx(0.5**0.5)),
        (3, "bird", 3, approx(1)),
    ]


def test_collocations(result):
    # Ten bigrams, of which six start with "new" and six end with "york".
    texts = ["New York"] * 5 + ["new car", "old york", "new the york", "a b c d"]
    expected = [("new", "york", 5, approx(log(5 * 10 / (6 * 6))))]
    assert result("collocations", [(1, text) for text in texts]) == expected


def test_word_cooccurrence(result):
    texts = ["b a a", "b the the the the a", "a the the the the the b", "c d", "c d"]
    assert result("word_cooccurrence", [(1, text) for text in texts]) == [("a", "b", 3)]


def test_actor_top_words(result):
    roles = [(1, 7), (1, 7), (2, 7), (3, 7), (2, 8), (4, 9), (None, 8), (3, None)]
    assert result(
        "actor_top_words",
        credits=[(movie, None, actor, None) for movie, actor in roles],
    ) == [
        (7, 1, "bird", 4),
        (7, 2, "cat", 3),
        (7, 3, "dog", 2),
        (8, 1, "bird", 1),
        (8, 2, "dog", 1),
    ]


def test_character_mentions(result):
    roles = [
        (1, "CAT"),
        (1, "CAT"),
        (1, "The Cat"),
        (1, "..."),
        (3, "Bird-Bird"),
        (9, "Cat"),
    ]
    assert result(
        "character_mentions", credits=[(*role, None, None) for role in roles]
    ) == [
        (1, "CAT", 3, 2),
        (1, "The Cat", 2, 1),
        (3, "Bird-Bird", 2, 1),
        (9, "Cat", 0, 0),
    ]


def test_genre_decade_summary(result):
    movies = [
        (1, "", 2001, ["War"]),
        (1, "", 1999, ["Sea"]),
        (2, "", 2005, ["War"]),
        (3, "", None, ["War"]),
    ]
    credits = [(1, None, 7, None), (2, None, 7, None), (2, None, 8, None)]
    assert result("genre_decade_summary", movies=movies, credits=credits) == [
        (None, None, 2, 2, 7),
        (None, 1990, 1, 1, 5),
        (None, 2000, 1, 2, 2),
        ("Sea", None, 1, 1, 5),
        ("Sea", 1990, 1, 1, 5),
        ("War", None, 2, 2, 7),
        ("War", 1990, 1, 1, 5),
        ("War", 2000, 1, 2, 2),
    ]


def test_cast_demographics(result):
    releases = [
        ("1", "2003", '{"a": "Peru"}'),
        ("1", "1999-07", '{"a": "Peru", "b": "Fiji"}'),
    ]
    roles = [
        ("1", "F", "20"),
        ("1", "F", "20"),
        ("1", "F", "31"),
        ("1", "F", "-4"),
        ("1", "", ""),
        ("01", "M", "9"),
    ]
    tables = {
        "movie_lines": [
            (f"{id_}\t\tT\t{date}\t\t\t\t{countries}",)
            for id_, date, countries in releases
        ],
        "character_lines": [
            (f"{id_}\t\t\t\t\t{gender}\t\t\tA\t{age}",) for id_, gender, age in roles
        ],
    }
    groups = [(1990, None, 1, 0.25, None), (1990, "F", 3, 0.75, 25.5)]
    expected = [(country, *group) for country in ("Fiji", "Peru") for group in groups]
    assert result("cast_demographics", **tables) == expected


def test_credit_actor_matching(result):
    # Actors 1 and 2 share a normalized name.
    # Actor 1 co-stars with actors 5 and 6 across movies 10 and 11.
    resolved = [
        (10, 1, "Ann Lee"),
        (11, 1, None),
        (12, 2, "ANN-LEE"),
        (10, 5, None),
        (11, 5, None),
    ]
    resolved += [
        (11, 6, None),
        (12, 6, None),
        (20, 5, None),
        (20, 6, None),
        (21, 6, None),
        (22, 3, "Bo"),
    ]
    unresolved = [
        (20, None, "ann lee"),
        (21, None, "Ann Lee"),
        (22, None, "Bo"),
        (22, None, "Lee Ann"),
    ]
    credits = [
        (movie, None, actor, name) for movie, actor, name in resolved + unresolved * 2
    ]
    assert result("credit_actor_matching", credits=credits) == [
        (20, "ann lee", 2, 2, 1),
        (21, "Ann Lee", 2, 1, None),
        (22, "Bo", 1, 0, 3),
        (22, "Lee Ann", 0, None, None),
    ]
