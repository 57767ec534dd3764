"""Small tables of edge-case rows. All data, including the corrupted lines, is synthetic.

One movie holds about a third of the plots and credits. The vocabulary is tiny, so that phrases
recur, searches match and ranks tie.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotlex.sources.tables import SCHEMAS

HOT_MOVIE_ID = 17

WORDS = [
    *["the"] * 8,
    *["of", "a", "cat", "Cat", "DOG", "dog's", "end!", "Ann", "Lee"] * 2,
    "after",
    "Été",
    "été",
    "μωφε",
    "むへ",
    "😀",
    "😀😀x",
    "Ａ",
    '"quoted',
    "back\\slash",
    "a\vb",
    "no\u00a0break",
    "line\u2028sep",
    "\ufeffmark",
    "7",
    "007",
    "cart",
    "cast",
    "x" * 300,
]
STOP_ENTRIES = ["the", "the", "of", "a", "After", "cat ", "", "ann-lee", "a, dog"]
WORD_SEPARATORS = [*[" "] * 10, ", ", ". ", "-", "\t", "\f", "  ", "..."]
MOVIE_IDS = [
    -10_001,
    -1,
    0,
    2,
    5,
    9,
    10,
    15,
    20,
    9_999,
    10_000,
    250_000,
    2**40,
    2**62 + 1,
]
LINE_IDS = [
    "9",
    "10",
    "2",
    "17",
    "17",
    "17",
    "007",
    "+7",
    "-7",
    "7.5",
    "7,text",
    "tmp7",
    "7\v",
    "  8",
    "+-3",
    "٣",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "0" * 30 + "4",
    "",
]
RECORD_IDS = [
    "9",
    "10",
    "2",
    "02",
    "2 ",
    "",
    "17",
    "17",
    "17",
    "x",
    "7",
    "0",
    "5\u2028",
]
NAMES = [
    "Ann Lee",
    "ann lee",
    "Lee",
    "Ann-Lee",
    "the cat",
    "the the",
    "the cat of the",
    "Zoe",
    "Abe",
    "A",
    "Ab",
    "Émile",
    "😀",
    "Ａ",
    "",
    " ",
    "...",
    '"Bo',
    "Beta, Part II",
    "back\\slash",
]
DATES = [
    "1999",
    "1999-07",
    "1999-07-31",
    "0001",
    "99",
    "1999-7",
    "1999\u2028",
    "unknown",
    "",
    "١٩٩٩",
]
NUMBERS = [
    "12",
    "007",
    "1.50",
    "1.",
    ".5",
    "-4",
    "+4",
    "1e3",
    " 5",
    "",
    "9" * 18,
    "9" * 19,
    "9" * 10,
]
JSON_OBJECTS = [
    "{}",
    '{"a": "Zed", "b": "F\\u00e9erie", "c": "Abc"}',
    '{"a": "say \\"hi\\""}',
    '{"a": ',
    "",
    '{"a": 1}',
    '{"a": null}',
    '["a"]',
    "{'a': 'b'}",
    '{"a": "b"} x',
    '{"a": {"b": "c"}}',
    '"a"',
]
GENRES = [
    None,
    [],
    [None],
    ["Drama"],
    ["Drama"],
    ["drama", "War"],
    ["War", "War", None],
    ["Sea, Sail", ""],
]
SEARCHES = [
    (None, "cat"),
    ("", None),
    ("... - ,", None),
    ("the", None),
    ("the of", "after"),
    ("CAT", "cat"),
    ("the the", None),
    ("the the the", ""),
    ("Ann-Lee", None),
    ("lee ann", "dog's μωφε"),
    ("the cat of the", None),
    ("cat dog end! after", None),
    ("été", None),
    ("ete", None),
    ("cta", None),
    ("z", None),
    ("😀x", None),
    ("μωφ むへへへ", None),
    ("qqwwjjyy", None),
    (" ".join(f"w{i}" for i in range(25)), None),
]

# The last second of a Sunday in UTC, which is already Monday in time zones east of UTC.
START_TIME = datetime(2024, 1, 7, 23, 59, 59, tzinfo=UTC)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_text(separators=WORD_SEPARATORS) -> str:
        length = rng.choice([0, 1, 2, 5, 12, 30, 60])
        return "".join(
            rng.choice(WORDS) + rng.choice(separators) for _ in range(length)
        )

    def random_plot() -> str | None:
        return rng.choice(
            [
                None,
                "... - ,",
                "the the the",
                *[random_text(WORD_SEPARATORS + ["\n", "\r\n"])] * 9,
            ]
        )

    def random_movie_id() -> int:
        return HOT_MOVIE_ID if rng.random() < 1 / 3 else rng.choice(MOVIE_IDS)

    def random_timestamp() -> datetime:
        days = rng.choice([-20_000, 0, 1, 7, 8, 28])
        return START_TIME + timedelta(days=days, seconds=rng.randrange(2))

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_tsv_row(*field_options: list[str]) -> tuple[str]:
        fields = [rng.choice(options) for options in field_options]
        length = rng.choice([0, 2, 3, 8, 9, 20, 20, 20, 20])
        return ("\t".join(fields[:length]) + rng.choice(["", "", "\t\t", "\textra"]),)

    keys = ["k", ""]
    movie_fields = [
        RECORD_IDS,
        keys,
        NAMES,
        DATES,
        NUMBERS,
        NUMBERS,
        JSON_OBJECTS,
        JSON_OBJECTS,
        JSON_OBJECTS,
    ]
    character_fields = [
        RECORD_IDS,
        keys,
        DATES,
        NAMES,
        DATES,
        keys,
        NUMBERS,
        keys,
        NAMES,
        NUMBERS,
    ]
    years = [1057, 1990, 1999, 2000, 2023, -5]
    edits = [
        (
            i,
            rng.randrange(75, 100),
            random_movie_id(),
            random_plot(),
            rng.random() < 0.25,
            random_timestamp(),
        )
        for i in range(60)
    ]
    return {
        "plot_lines": [
            *[
                (rng.choice(LINE_IDS) + rng.choice("\t\t ") + random_text(),)
                for _ in range(80)
            ],
            *[
                (line,)
                for line in [
                    "",
                    " \t",
                    "-----",
                    "5",
                    "5\t",
                    "5\u2028",
                    "6\tcat",
                    "6\tcat",
                ]
            ],
        ],
        "movie_lines": [random_tsv_row(*movie_fields) for _ in range(70)],
        "character_lines": [
            random_tsv_row(*character_fields, keys, keys, keys) for _ in range(150)
        ],
        "stop_words": [(entry,) for entry in STOP_ENTRIES],
        "plots": [
            (i, random_movie_id(), random_plot(), maybe_null(random_timestamp()))
            for i in range(90)
        ],
        "movies": [
            (
                movie_id,
                maybe_null(rng.choice(NAMES)),
                maybe_null(rng.choice(years)),
                rng.choice(GENRES),
            )
            for movie_id in [
                HOT_MOVIE_ID,
                HOT_MOVIE_ID,
                404,
                *MOVIE_IDS[:-3],
                *MOVIE_IDS[:5],
            ]
        ],
        "credits": [
            (
                maybe_null(random_movie_id()),
                maybe_null(rng.choice(NAMES)),
                maybe_null(actor_id),
                maybe_null(rng.choice(NAMES)),
            )
            for actor_id in rng.choices(range(-2, 40), k=160)
        ],
        "plot_edits": edits + rng.sample(edits, 10),
        "saved_searches": [(i, *search) for i, search in enumerate(SEARCHES)],
        "documents": [
            (i, random_plot(), rng.choice(["en", "en", "EN", "", None]))
            for i in range(40)
        ],
    }


ROWS = _generate_tables(random.Random(7))


def to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_all_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
