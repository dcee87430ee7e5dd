"""Render conversations for training, once from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.text import let, named_struct, or_empty
from bankmart.operators.ordering import add_running_aggregates

# Fixed overhead added to each turn's length, which also bounds the number of turns per part.
_TURN_OVERHEAD_CHARS = 100
_BLOCK_TURNS = 128
_ZERO_WIDTH_SPACE = "\u200b"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, header, newline, text, ``end``, newline.

    The header is ``assistant`` for the perspective participant, ``system`` for ``system_role``
    turns, and ``user`` followed by the speaker's name for all other roles.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    system: str = "system"
    user: str = "user name="
    system_role: str = "system"
    unknown_name: str = "unknown"

    def header(self, role: Column, perspective: Column) -> Column:
        speaker_name = F.regexp_replace(
            F.coalesce(role, F.lit(self.unknown_name)), r"\s", "_"
        )
        role_label = (
            F.when(role == perspective, self.assistant)
            .when(role == self.system_role, self.system)
            .otherwise(F.concat(F.lit(self.user), self._defused(speaker_name)))
        )
        return F.concat(F.lit(self.start), role_label, F.lit("\n"))

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Escape start and end markers with a zero-width space to prevent turn injection."""
        for marker in filter(None, (self.start, self.end)):
            text = F.replace(
                text, F.lit(marker), F.lit(marker[0] + _ZERO_WIDTH_SPACE + marker[1:])
            )
        return text


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once for each participant.

    Every non-system role is a participant. Output rows have ``conv_id``, ``part``, ``perspective``
    (the role rendered as the assistant), ``n_turns``, the rendered ``text`` and its loss ``mask``:
    the ``start`` and ``end`` code point offsets of that participant's text, including end markers.
    Each participant turn is therefore trained on exactly once.

    By default, a conversation is rendered in full as part 0, so it must fit in one row. Set
    ``part_chars`` to split conversations at turn boundaries into parts of roughly that length.
    Parts are numbered from 0, and each is rendered for the participants who speak in it.

    Turns are sorted by number (nulls last), then role and text, and are deduplicated. Null text is
    treated as empty, a null role as an unknown user with no perspective, and null ids as one
    conversation. Conversations without participants produce no rows. Other columns are ignored.
    """
    cleaned_turns = turns.select(
        "conv_id", "turn", "role", or_empty("text").alias("text")
    )
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    parts = (
        _assign_parts(
            cleaned_turns.select("conv_id", turn_struct.alias("turn")), part_chars
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
    )
    speakers = F.filter(
        F.array_distinct("turns.role"), lambda role: role != template.system_role
    )
    perspective = F.col("perspective")

    def render_turn(turn: Column) -> Column:
        return named_struct(
            header=template.header(turn.role, perspective),
            body=template.body(turn.text),
            is_own=turn.role.eqNullSafe(perspective),
        )

    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit("\n"))
    )
    return (
        parts.withColumn("perspective", F.explode(speakers))
        .withColumn("turns", F.transform("turns", render_turn))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.size("turns").alias("n_turns"),
            F.array_join(turn_texts, "").alias("text"),
            _build_loss_mask(F.col("turns")).alias("mask"),
        )
    )


def _assign_parts(turns: DataFrame, part_chars: int | None) -> DataFrame:
    """Assign each turn a ``part`` by cumulative length, or part 0 if ``part_chars`` is None."""
    if part_chars is None:
        return turns.selectExpr("conv_id", "turn", "0L AS part")
    turn_chars = F.length("turn.text").cast("long") + _TURN_OVERHEAD_CHARS
    with_offsets = add_running_aggregates(
        turns.distinct(), ["conv_id"], ["turn"], totals={"before": turn_chars}
    )
    return with_offsets.selectExpr(
        "conv_id", "turn", f"before div {part_chars} AS part"
    )


def _build_loss_mask(rendered_turns: Column) -> Column:
    def build_span(turn: Column, offset: Column) -> Column:
        start = offset + F.length(turn.header)
        return F.when(
            turn.is_own, named_struct(start=start, end=start + F.length(turn.body))
        )

    lengths = F.transform(
        rendered_turns, lambda turn: F.length(turn.header) + F.length(turn.body) + 1
    )
    return F.array_compact(
        F.zip_with(rendered_turns, let(lengths, _compute_offsets), build_span)
    )


def _compute_offsets(lengths: Column) -> Column:
    """Return the exclusive prefix sums of the non-empty array ``lengths``.

    Each append copies the array, so sums are computed across small blocks, then within each block.
    """

    def append_sum(acc: Column, length: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + length))

    def compute_prefix_sums(values: Column, initial: Column) -> Column:
        return F.slice(
            F.aggregate(values, F.array(initial), append_sum), 1, F.size(values)
        )

    block_starts = F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK_TURNS))
    blocks = F.transform(
        block_starts, lambda start: F.slice(lengths, start, _BLOCK_TURNS)
    )
    block_totals = F.transform(
        blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
    )
    return F.flatten(
        F.zip_with(
            blocks, compute_prefix_sums(block_totals, F.lit(0)), compute_prefix_sums
        )
    )
