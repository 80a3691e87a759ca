"""Format conversations for supervised training, with a loss mask and round-trip validation."""

from collections.abc import Collection, Iterator
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.functions.clock import floor_div
from axlewatch.llm.chat_template import ChatSyntaxError, ChatTemplate
from axlewatch.llm.rows import map_rows
from axlewatch.llm.words import sanitize_text

SEGMENT_TURNS = 1024

_SEGMENT_SCHEMA = "conv_id long, block long, part int, n_turns int, text string, loss_spans array<struct<start:int,end:int>>"
_NULL_TURN_BLOCK = 2**63 - 1


def turn_block_index(segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return each row's block index, ``turn // segment_turns``. Null turns form the last block."""
    return F.coalesce(
        floor_div(F.col("turn").cast("long"), segment_turns), F.lit(_NULL_TURN_BLOCK)
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render rows of conv_id, turn, role and text. Returns conv_id, block, part, n_turns, text and loss_spans.

    Concatenating segment texts in (block, part) order gives the full conversation. A typical conversation fits in
    one segment; a very long one is split at turn boundaries and rendered across tasks. ``loss_spans`` are the
    half-open code point ranges of the messages from ``loss_roles`` within a segment.

    Rows are sorted by turn (nulls last), then role, then text. Duplicate rows are kept as repeated turns. A null
    role or text is treated as empty, rows with a null conv_id form one conversation, and other columns are ignored.
    """

    def render_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block), block_rows in groupby(rows, key=lambda row: row[:2]):
            part = 0
            while input_turns := [row[2:] for row in islice(block_rows, segment_turns)]:
                text = "".join(template.render(*turn) for turn in input_turns)
                parsed_turns = template.parse(text)
                if [turn[:2] for turn in parsed_turns] != input_turns:
                    raise ChatSyntaxError(
                        f"the template runs the turns of conversation {conv_id} together"
                    )
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role in loss_roles
                ]
                yield conv_id, block, part, len(parsed_turns), text, spans
                part += 1

    sorted_df = (
        turns_df.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            turn_block_index(segment_turns).alias("block"),
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
            "turn",
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_rows(sorted_df.drop("turn"), render_segments, _SEGMENT_SCHEMA)
