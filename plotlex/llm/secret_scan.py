"""Detect credentials in text using regex rules and entropy.

Rules match secrets with a known format. To find the rest, every long run of a character class is
treated as a candidate and scanned with a sliding window. Windows whose Shannon entropy reaches the
class's threshold are reported as likely generated keys, unless the candidate is allow-listed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from plotlex.llm.batches import Texts, add_columns

ENTROPY_KIND = "entropy"

# Entropy sums use fixed-point integers so that rounding errors do not accumulate.
_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class Rule:
    """A regex rule for leftmost, non-overlapping matches with ``group`` length >= ``min_chars``."""

    kind: str
    pattern: re.Pattern
    min_chars: int = 0
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = self.pattern.finditer(text)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_chars
        )


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by generated keys, with its window size and entropy threshold.

    A candidate must match every pattern in ``mixes``, which excludes words and plain numbers.
    """

    alphabet: str
    window: int
    min_bits: float
    mixes: tuple[str, ...]

    @cached_property
    def runs(self) -> re.Pattern:
        return _compile_run_pattern(self.alphabet, self.window)

    def spans(self, text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield the spans of high-entropy windows within ``text[start:end]``."""
        for run in self.runs.finditer(text, start, end):
            if all(re.search(pattern, run[0]) for pattern in self.mixes):
                for offset, entropy in enumerate(
                    window_entropies(run[0], self.window), run.start()
                ):
                    if entropy >= self.min_bits:
                        yield offset, offset + self.window


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

RULES = (
    Rule(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        min_chars=6,
        group=2,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), min_chars=20),
    Rule("hex", re.compile("[0-9a-f]{24,}")),
)

# Random strings from these classes average 3.5, 3.8, 4.0 and 4.2 bits of entropy per window.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 24, 3.0, ("[0-9]", "[a-fA-F]")),
    CharacterClass("0-9A-Z", 20, 3.5, ("[0-9][A-Z]", "[A-Z][0-9]")),
    CharacterClass("0-9a-z", 24, 3.7, ("[0-9][a-z]", "[a-z][0-9]")),
    CharacterClass(r"0-9A-Za-z+/_\-", 24, 4.0, ("[0-9][A-Za-z]", "[a-z][A-Z]")),
)

# Known high-entropy false positives: UUIDs, integrity digests, alphabets and placeholders.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme",
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans in code points, end exclusive.

    Spans are sorted by start, then by rule order, with kind ``entropy`` last; spans of different
    kinds may overlap. A candidate containing a match for an ``allow_list`` pattern produces no
    entropy span, but rule matches are always reported. Each row's full text is scanned
    independently. A null or empty text gets an empty array. Other columns are preserved, and empty
    input yields empty output.
    """
    scanner = SecretScanner(rules, classes, allow_list)

    def scan_batch(texts: Texts) -> list:
        return [[scanner.spans(text.decode(errors="replace")) for text in texts]]

    return add_columns(
        docs,
        scan_batch,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
    )


class SecretScanner:
    """Scans a single text for secrets; see :func:`scan_secrets`."""

    def __init__(
        self,
        rules: Sequence[Rule],
        classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
    ):
        self._rules, self._classes = rules, classes
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        alphabet = "".join(char_class.alphabet for char_class in classes)
        self._candidates = classes and _compile_run_pattern(
            alphabet, min(char_class.window for char_class in classes)
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        findings = [
            (rule.kind, *span) for rule in self._rules for span in rule.spans(text)
        ]
        for candidate in self._candidates.finditer(text) if self._classes else ():
            bounds = candidate.span()
            entropy_spans = [
                span
                for char_class in self._classes
                for span in _merged(char_class.spans(text, *bounds))
            ]
            if entropy_spans and not any(
                pattern.search(candidate[0]) for pattern in self._allowed
            ):
                findings += [
                    (ENTROPY_KIND, *span) for span in _merged(sorted(entropy_spans))
                ]
        return sorted(findings, key=lambda span: span[1])


def window_entropies(text: str, width: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in constant time per step.

    The entropy is ``log2(width) - sum(c * log2(c)) / width`` over the window's character counts,
    and each step updates only two of those counts.
    """
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(width + 1)
    ]
    counts, total = Counter(), 0
    for i, incoming in enumerate(text):
        if i >= width:
            outgoing = text[i - width]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if i >= width - 1:
            yield (terms[width] - total) / (width * _FIXED_POINT_SCALE)


def _compile_run_pattern(alphabet: str, min_length: int) -> re.Pattern:
    return re.compile(f"(?<![{alphabet}])[{alphabet}]{{{min_length},}}")


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping spans. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
