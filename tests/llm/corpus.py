"""Synthetic texts for testing the corpus operators."""

import random
import string

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases for tokenization, case folding and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "\x00 nul\x1fand\x85other spaces here",
    "İstanbul ΟΔΟΣ Straße J̌ab é ́alone ǅ",
    "漢字とカナ😀😀 it's we'll 'S 12,345.60",
    "<|endoftext|> <|ENDOFTEXT|>x<|startoftext|>y </s>",
    "Dots... and!? Mixed,.;: É. ÿ, µ ª×÷",
]


def vocabulary(seed: int, size: int = 3_000) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randint(3, 9) for _ in range(size)]
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


WORDS = vocabulary(0)


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [rng.choice(WORDS)], [words[index], rng.choice(WORDS)]]
        )
    return " ".join(words)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to its connected component using minimum label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
