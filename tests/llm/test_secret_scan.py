"""Test secret scanning against reference regexes and entropies. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from plotlex.llm import queries
from plotlex.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    RULES,
    SecretScanner,
    scan_secrets,
    window_entropies,
)
from tests.compare import read_table_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

FAKE_API_KEY = "q7Zr2LxV9bT4mKd8Wc1YhN5sGf3P"


def detect_secrets(text: str, allow_list=ALLOW_LIST) -> list[tuple[str, str]]:
    spans = SecretScanner(RULES, CHARACTER_CLASSES, allow_list).spans(text)
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_incremental_entropies_match_full_recomputation():
    text = "".join(random.Random(1).choices("aaab0123XY", k=300)) + "z" * 30
    for width in (1, 5, 24):
        windows = [Counter(text[i : i + width]) for i in range(len(text) - width + 1)]
        expected = [
            -sum(n / width * math.log2(n / width) for n in w.values()) for w in windows
        ]
        assert list(window_entropies(text, width)) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('"API_Key" = "abc.def"', [("assign", 'API_Key" = "abc.def')]),
        ("token=short, paſſword=lookalike", []),
        ("secret=token: swallowed", []),
        ("AKIA" + "A" * 15 + " AKIA" + "B" * 16, [("access", "AKIA" + "B" * 16)]),
        (
            "a" * 23 + " token=" + "b" * 24,
            [("assign", "token=" + "b" * 24), ("hex", "b" * 24)],
        ),
        (f"see {FAKE_API_KEY}.", [("entropy", FAKE_API_KEY)]),
        (
            "Donaudampfschifffahrtsgesellschaftskapitaen getUserAccountSettingsByName",
            [],
        ),
        (f"sha256-{FAKE_API_KEY} {FAKE_API_KEY}EXAMPLE", []),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert detect_secrets(text) == expected


def test_allow_list_suppresses_only_entropy_spans():
    assert [kind for kind, _ in detect_secrets(f"token={FAKE_API_KEY}")] == [
        "assign",
        "entropy",
    ]
    assert [kind for kind, _ in detect_secrets(f"token={FAKE_API_KEY}", ["^q7Z"])] == [
        "assign"
    ]


def test_sliding_window_detects_key_in_low_entropy_text():
    [(kind, span)] = detect_secrets("x" * 500 + FAKE_API_KEY + "x" * 500)
    assert kind == "entropy" and FAKE_API_KEY in span and len(span) < 50


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.digits + string.ascii_uppercase,
        string.digits + string.ascii_lowercase,
        string.digits + string.ascii_letters + "+/",
    ],
)
def test_detects_random_keys_in_each_character_class(alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    assert sum("entropy" in dict(detect_secrets(key)) for key in keys) >= 196


def test_handles_edge_case_rows_and_reports_code_point_offsets(cluttered):
    prefix = "😀é " + prose(random.Random(3), 200_000) + " "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prefix + FAKE_API_KEY),
        (None, prefix + FAKE_API_KEY),
    ]
    spans = [
        list(map(tuple, row.secrets))
        for row in scan_secrets(cluttered(rows, DOCS_SCHEMA)).collect()
    ]
    assert (
        spans
        == [[]] * len(EDGE_CASE_TEXTS)
        + [[("entropy", len(prefix), len(prefix + FAKE_API_KEY))]] * 2
    )


def test_sample_documents_match_reference_regexes(spark, sample):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    texts = {row[0]: row[1] for row in read_table_rows(sample.folder, "documents")}
    rows = queries.secret_spans(spark, sample.folder).collect()
    assert len(rows) == len(texts) and any(row.n_entropy for row in rows)
    for row in rows:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        formatted_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span[2] == kind for span in spans) for kind in rules
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
