"""Chat formatting from a declarative template, using only DataFrame functions.

A template is a finite-state machine whose states are the roles. Each turn is a transition: it is
validated against the template, and emits the role's markers and the escaped text with loss flags.

To handle skew, conversations are processed in blocks of turns. A block only needs the previous
block's final state, so even a conversation with a third of all rows is spread over many tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotlex.operators.counts import union_by_name

# Special states of the state machine. Role states are numbered from 1.
_START, _UNKNOWN = 0, -1


@dataclass(frozen=True)
class Role:
    """A state in the template: the markers its turns emit and the roles allowed to follow."""

    opening: str
    closing: str
    then: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and allowed turn order of a chat format.

    A turn with an undeclared role is rendered as its role name and text, delimited by the three
    ``unknown`` markers. It is always flagged as out of order, but its content is preserved.
    """

    begin: str
    first: tuple[str, ...]
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str]

    def __post_init__(self):
        if len(set(self.openings)) < len(self.openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or "\\" in marker
                or overlaps
                or marker != other
                and marker in other
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be told from a text beside {other!r}"
                )

    @property
    def openings(self) -> list[str]:
        return [*(role.opening for role in self.roles.values()), self.unknown[0]]

    @property
    def closings(self) -> list[str]:
        return [*(role.closing for role in self.roles.values()), self.unknown[2]]

    @property
    def controls(self) -> list[str]:
        """All control markers that can appear in a formatted conversation."""
        return sorted({self.begin, *self.openings, *self.closings, *self.unknown})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each marker."""
        marker_patterns = [
            f"{_regex_quote(marker[0])}(?={_regex_quote(marker[1:])})"
            for marker in self.controls
        ]
        needs_escaping = text.contains("\\")
        for marker in self.controls:
            needs_escaping |= text.contains(marker)
        escaped = F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")
        return F.when(needs_escaping, escaped).otherwise(text)

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    first=("system", "user"),
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", then=("user",)),
        "user": Role("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Role(
            "[ANSWER]", "</s>", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", then=("assistant", "tool")),
    },
    unknown=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def build_segments(
    turns: DataFrame, template: ChatTemplate, block_turns: int = 256
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into text segments, ignoring other columns.

    Returns ``(conv_id, block, n_blocks, position, part, text, loss, in_order, may_end)``, where
    ``position`` is the 0-based row index in the conversation and ``part`` is the segment index in
    the row. ``in_order`` indicates whether the template allows this turn after the previous one,
    and ``may_end`` whether the conversation may end with it.

    No rows are dropped. A null text or role is treated as empty, null turns sort last, and ties on
    turn are broken by role, then text. Rows with a null ``conv_id`` form a single conversation.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    turns_df = turns.select(
        "conv_id",
        F.floor(turn_number / block_turns).alias("block"),
        turn_number.alias("turn"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    states = {role: state for state, role in enumerate(template.roles, 1)}
    turns_df = turns_df.withColumn(
        "state", F.coalesce(_map_lookup(states, F.col("role")), F.lit(_UNKNOWN))
    )

    # A block's entry row has a null turn, so it sorts first and passes its state to the first turn.
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = (
        F.first("rows_before").over(running_window)
        + F.row_number().over(block_window)
        - 2
    )
    previous_state = F.lag("state").over(block_window)
    n_blocks = F.first("n_blocks").over(running_window)
    transitions_df = (
        union_by_name(turns_df, _block_entry_states(turns_df))
        .withColumns(
            {"previous": previous_state, "position": position, "n_blocks": n_blocks}
        )
        .filter(F.col("turn").isNotNull())
    )
    successors = {states[name]: role.then for name, role in template.roles.items()}
    transitions = {
        state: list(next_roles)
        for state, next_roles in {_START: template.first, **successors}.items()
    }
    is_allowed = F.array_contains(
        _map_lookup(transitions, F.col("previous")), F.col("role")
    )
    accepting_roles = [name for name, role in template.roles.items() if role.may_end]
    return transitions_df.select(
        "conv_id",
        "block",
        "n_blocks",
        "position",
        F.inline(_turn_segments(template)),
        F.coalesce(is_allowed, F.lit(False)).alias("in_order"),
        F.col("role").isin(accepting_roles).alias("may_end"),
    ).filter((F.col("part") > 0) | (F.col("position") == 0))


def render_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate segments into ``(conv_id, block, n_blocks, text, loss_spans, in_order, may_end)``.

    A conversation's blocks, in order, make up its formatted text; nearly all have a single block.
    ``loss_spans`` is the loss mask, as ``(start, end)`` code point offsets into the block's text.
    """
    block_window = Window.partitionBy("conv_id", "block").orderBy("position", "part")
    end = F.sum(F.length("text")).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = segments_df.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("text")
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("position", "part", "text")))
    spans = F.collect_list(F.when(F.col("loss"), F.struct("start", "end")))
    return offsets_df.groupBy("conv_id", "block", "n_blocks").agg(
        F.array_join(sorted_segments["text"], "").alias("text"),
        F.sort_array(spans).alias("loss_spans"),
        F.every("in_order").alias("in_order"),
        F.max_by("may_end", "position").alias("may_end"),
    )


def parse_rendered(rendered_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``turns`` (role and text) and ``loss_text``, using only the formatted text and mask."""
    *openings, unknown_opening = map(_regex_quote, template.openings)
    unknown_role_pattern = f"{unknown_opening}(.*?){_regex_quote(template.unknown[1])}"
    closing_pattern = "|".join(map(_regex_quote, template.closings))
    turn_pattern = F.lit(
        f"(?s)(?:({'|'.join(openings)})|{unknown_role_pattern})(.*?)(?:{closing_pattern})"
    )
    groups = {"opening": 1, "name": 2, "text": 3}
    matches = F.arrays_zip(
        *[
            F.regexp_extract_all("text", turn_pattern, index).alias(name)
            for name, index in groups.items()
        ]
    )
    role_by_opening = {role.opening: name for name, role in template.roles.items()}

    def parse_turn(match: Column) -> Column:
        role = F.coalesce(
            _map_lookup(role_by_opening, match["opening"]),
            template.unescape(match["name"]),
        )
        return F.struct(
            role.alias("role"), template.unescape(match["text"]).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return template.unescape(
            F.col("text").substr(start.cast("int"), length.cast("int"))
        )

    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return rendered_df.withColumns(
        {"turns": F.transform(matches, parse_turn), "loss_text": loss_text}
    )


def audit_round_trip(rendered_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of the :func:`parse_rendered` output.

    These match the source rows if formatting was lossless. ``in_order`` indicates whether every
    turn was allowed, and ``complete`` whether the state machine also ended in an accepting state.
    Hashing is sequential, so this is the only step that concatenates a conversation's blocks, up to
    a limit of 2 GB. Single-block conversations are hashed before the aggregation.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def hash_if_single_block(text: Column) -> Column:
        return F.when(F.col("n_blocks") == 1, F.sha2(text, 256)).otherwise(text)

    def hash_blocks(col_name: str) -> Column:
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("block", col_name)))[col_name], ""
        )
        return F.when(F.count("*") == 1, concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    transcript = F.array_join(F.transform("turns", serialize_turn), "")
    blocks_df = parse_rendered(rendered_df, template).withColumns(
        {
            "said": hash_if_single_block(transcript),
            "learned": hash_if_single_block(F.col("loss_text")),
        }
    )
    return blocks_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_blocks("said").alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        hash_blocks("learned").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.every("in_order").alias("in_order"),
        (F.every("in_order") & F.max_by("may_end", "block")).alias("complete"),
    )


def _block_entry_states(turns_df: DataFrame) -> DataFrame:
    """Return each block's entry state and the number of preceding rows in its conversation."""
    exit_states_df = turns_df.groupBy("conv_id", "block").agg(
        F.max_by("state", F.struct("turn", "role")).alias("exit"),
        F.count("*").alias("n_rows"),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    return exit_states_df.select(
        "conv_id",
        "block",
        F.lag("exit", default=_START).over(conv_window).alias("state"),
        (F.sum("n_rows").over(conv_window) - F.col("n_rows")).alias("rows_before"),
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_blocks"),
    )


def _turn_segments(template: ChatTemplate) -> Column:
    """Return a turn's ``(part, text, loss)`` segments, with the ``begin`` marker as part 0."""

    def build_struct(part: int, text: Column | str, loss: bool) -> Column:
        fields = {"part": part, "text": text, "loss": loss}
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    def build_array(*segments: tuple[Column | str, bool]) -> Column:
        segments = (template.begin, False), *segments
        return F.array(
            *[build_struct(part, *segment) for part, segment in enumerate(segments)]
        )

    text, (opening, separator, closing) = (
        template.escape(F.col("text")),
        template.unknown,
    )
    unknown_role_parts = [
        opening,
        template.escape(F.col("role")),
        separator,
        text,
        closing,
    ]
    segments_col = build_array(
        *[(part_text, False) for part_text in unknown_role_parts]
    )
    for name, role in template.roles.items():
        role_segments = [
            (role.opening, False),
            (text, role.loss_on_text),
            (role.closing, role.loss_on_closing),
        ]
        segments_col = F.when(
            F.col("role") == name, build_array(*role_segments)
        ).otherwise(segments_col)
    return segments_col


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def _regex_quote(marker: str) -> str:
    return rf"\Q{marker}\E"
