"""Helpers for reading and writing text files without Spark."""

from pathlib import Path

from plotlex.sources.dump import Dump

# A synthetic dump, small enough to verify by hand.
DUMP = {
    "plot_lines": [
        "10\tThe cat, the well-known cat.",
        "9\tA dog's day - the END!",
        "2\tÉté U.S. 1,000",
        "10\tcat",
        "7",
    ],
    "stop_words": ["the", "a", "Cat", "day ", "", "the", "well-known"],
    "movie_lines": ["10\tm10\tAlpha", "9\tm9\tBeta, Part II\textra", '2\tm2\t"Gamma"'],
    "character_lines": [
        "10\t1\t2\t3\t4\t5\t6\t7\tZoe",
        "10\t1\t2\t3\t4\t5\t6\t7\tAbe",
        "10\t\t\t\t\t\t\t\tAbe",
        "9\t1\t2\t3\t4\t5\t6\t7\t\textra",
        "9\t1\t2\t3\t4\t5\t6\t7\tBo",
        "77\t1\t2\t3\t4\t5\t6\t7\tOrphan",
        "02\t1\t2\t3\t4\t5\t6\t7\tPad",
    ],
}

_SINGLE_OCCURRENCE_WORDS = [
    "000",
    "1",
    "a",
    "day",
    "dog's",
    "end!",
    "known",
    "s",
    "u",
    "well",
    "été",
]

# Expected output lines of each job for ``DUMP``, in order.
EXPECTED_OUTPUTS = {
    "word_count": ["15"],
    "word_freq": [
        "cat\t3",
        "the\t3",
        *[f"{word}\t1" for word in _SINGLE_OCCURRENCE_WORDS],
    ],
    "word_freq_stop": [
        "cat\t3",
        *[f"{word}\t1" for word in _SINGLE_OCCURRENCE_WORDS if word != "a"],
    ],
    "inverted_index": [
        "000\t2,1",
        "1\t2,1",
        "a\t9,1",
        "cat\t10,3",
        "day\t9,1",
        "dog's\t9,1",
        "end!\t9,1",
        "known\t10,1",
        "s\t2,1",
        "the\t9,1 10,2",
        "u\t2,1",
        "well\t10,1",
        "été\t2,1",
    ],
    "title_cast_join": [
        "02\tPad",
        "10\tAlpha,Abe,Abe,Zoe",
        '2\t"Gamma"',
        "77\tOrphan",
        "9\tBeta, Part II,,Bo",
    ],
}


def write_file(path: Path | str, lines: list[str]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(f"{line}\n" for line in lines).encode())


def make_dump(base: Path, **overrides: list[str] | None) -> str:
    """Write ``DUMP`` under ``base``. Each override replaces a file's lines, or omits it if None."""
    for name, lines in (DUMP | overrides).items():
        if lines is not None:
            write_file(Dump(str(base)).path(name), lines)
    return str(base)


def list_part_files(output_dir: Path) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in filename order."""
    content = b"".join(file.read_bytes() for file in list_part_files(output_dir))
    return content.decode().split("\n")[:-1]
