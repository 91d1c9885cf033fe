"""Format conversations for fine-tuning, with a loss mask over assistant turns, using only native Spark expressions.

A conversation is a sequence of *blocks*, one for each run of consecutive turns with the same role:

    <s>user[INST]first text[/INST]second text</s><s>assistant[INST]answer</s>

Long conversations are split into *parts* that are formatted in parallel. Concatenating the parts in order gives
the same text as formatting the conversation in a single task.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.llm.corpus import measured
from eventimpact.operators.ranking import with_group_row_number
from eventimpact.scratch import materialize

TURNS_PER_PART = 256

_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters that open a block, terminate its role, separate its turns and close it.

    A delimiter inside a text or role is escaped by inserting a backslash after its first character, even if it
    already has backslashes there. This prevents turn injection and leaves the rest of the text unchanged.
    """

    opening: str = "<s>"
    after_role: str = "[INST]"
    between_turns: str = "[/INST]"
    closing: str = "</s>"

    def __post_init__(self) -> None:
        delims = astuple(self)
        suffixes = "".join(delim[1:] for delim in delims)
        for delim in delims:
            if (
                len(delim) < 2
                or "\\" in delim
                or delim[0] in suffixes
                or sum(d.startswith(delim) for d in delims) > 1
            ):
                raise ValueError(
                    f"{delim!r} is too short, has a backslash or can overlap with a control string."
                )

    def escape(self, text: Column) -> Column:
        """Escape all template delimiters in ``text``."""
        return F.regexp_replace(text, self._first_characters(backslashes="*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(
            text, rf"({self._first_characters(backslashes='+')})\\", "$1"
        )

    def _first_characters(self, backslashes: str) -> str:
        return "|".join(
            rf"{re.escape(delim[0])}(?=\\{backslashes}{re.escape(delim[1:])})"
            for delim in astuple(self)
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` (zero-based, out of ``n_parts``) with ``text`` and ``loss_spans``.

    Spans cover the texts of ``loss_role`` as zero-based, end-exclusive code point offsets. ``open_role`` is
    the role of the block continued from the previous part, or null if there is none.

    A null ``text`` or ``role`` is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows with
    a null ``turn`` sort last. Ties, however many, are broken by role and then by text. Duplicate rows are kept as
    repeated turns. Texts are never split or truncated, other columns are ignored, and empty input returns no rows.
    """
    keyed_turns = _assign_part_keys(turns, turns_per_part)
    sort_cols = ["unnumbered", "turn", "role"]
    # Look up the roles of adjacent parts in a small metadata table that excludes the texts.
    part_window = Window.partitionBy("conversation").orderBy("place")
    boundary_roles = keyed_turns.groupBy("conversation", "place").agg(
        F.min(F.struct(*sort_cols)).role.alias("first_role"),
        F.max(F.struct(*sort_cols)).role.alias("last_role"),
    )
    part_metadata = boundary_roles.select(
        "conversation",
        "place",
        (F.row_number().over(part_window) - 1).alias("part"),
        F.count("*").over(Window.partitionBy("conversation")).alias("n_parts"),
        F.when(
            F.lag("last_role").over(part_window) == F.col("first_role"),
            F.col("first_role"),
        ).alias("open_role"),
        F.lead("first_role")
        .over(part_window)
        .eqNullSafe(F.col("last_role"))
        .alias("stays_open"),
    )
    parts = keyed_turns.groupBy("conversation", "place").agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols, "text"))).alias("turns")
    )
    return (
        parts.join(part_metadata, ["conversation", "place"])
        .withColumn("blocks", _merge_adjacent_turns(F.col("turns")))
        .withColumn("pieces", _pieces(F.col("blocks"), template, loss_role))
        .select(
            "conversation.conv_id",
            "part",
            "n_parts",
            "open_role",
            F.array_join("pieces.text", "").alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each part, adding its original ``turns`` (role and text) and the ``loss_text`` covered by its loss mask."""

    def split(text: Column, delim: str) -> Column:
        return F.split(text, re.escape(delim))

    def parse_turns(role: Column, body: Column) -> Column:
        texts = split(body, template.between_turns)
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    def parse_block(block: Column, block_index: Column) -> Column:
        fields = split(block, template.after_role)
        continued_turns = F.filter(
            parse_turns(F.col("open_role"), block), lambda _, turn_index: turn_index > 0
        )
        return F.when(block_index == 0, continued_turns).otherwise(
            parse_turns(template.unescape(fields[0]), fields[1])
        )

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        )

    blocks = split(F.replace("text", F.lit(template.closing)), template.opening)
    return formatted.withColumns(
        {
            "turns": F.flatten(F.transform(blocks, parse_block)),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def _assign_part_keys(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the part key column ``place``. Keys preserve turn order, and each has a bounded number of rows."""
    df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
        f"struct(turn IS NULL, turn DIV {turns_per_part}) AS stretch",
    )
    key_cols = ["conversation", "stretch"]
    skewed_keys = materialize(
        df.groupBy(*key_cols).count().filter(F.col("count") > 2 * turns_per_part),
        "tied-turns",
    )
    if skewed_keys.isEmpty():
        return df.withColumn("place", F.col("stretch"))

    skewed_keys = measured(skewed_keys.select(*key_cols))
    skewed_turns = df.join(skewed_keys, key_cols)
    # Number duplicate rows so that range partitioning can split them too.
    numbered_turns = (
        skewed_turns.groupBy(*skewed_turns.columns)
        .count()
        .withColumn("first", F.expr(f"explode(sequence(1, count, {turns_per_part}))"))
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(first, least(first + {turns_per_part - 1}, count)))"
            ),
        )
        .select(*df.columns, "copy", F.struct(*key_cols).alias("flood"))
    )
    ranked = with_group_row_number(
        numbered_turns, "flood", ["turn", "role", "text", "copy"], "rank"
    )
    bucketed_turns = ranked.select(
        *df.columns, F.expr(f"(rank - 1) DIV {turns_per_part} AS share")
    )
    df = df.join(skewed_keys, key_cols, "left_anti").unionByName(
        bucketed_turns, allowMissingColumns=True
    )
    return df.withColumn("place", F.struct("stretch", "share"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns with the same role into blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended_block = F.struct(
            last.role.alias("role"),
            F.array_append(last.texts, turn.text).alias("texts"),
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        return F.when(last.role == turn.role, merged).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(turns, F.array().cast(_BLOCKS_SCHEMA), append_turn)


def _pieces(blocks: Column, template: ChatTemplate, loss_role: str) -> Column:
    """Return a part's delimiter and escaped text segments in order. ``learnt`` flags those included in the loss."""

    def make_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("learnt"))

    def render_block(block: Column, block_index: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(block.role),
            F.lit(template.after_role),
        )
        is_continuation = (block_index == 0) & F.col("open_role").isNotNull()
        continues_in_next_part = (block_index == F.size(blocks) - 1) & F.col(
            "stays_open"
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when(
                (turn_index > 0) | is_continuation, template.between_turns
            ).otherwise(header)
            return F.array(
                make_segment(prefix),
                make_segment(template.escape(text), block.role == loss_role),
            )

        closing = make_segment(
            F.when(continues_in_next_part, "").otherwise(template.closing)
        )
        return F.array_append(F.flatten(F.transform(block.texts, render_turn)), closing)

    return F.flatten(F.transform(blocks, render_block))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc.end + F.length(segment.text)
        updated_spans = F.array_append(
            acc.spans, F.struct(acc.end.alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("end"),
            F.when(segment.learnt, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_state = F.struct(
        F.lit(0).alias("end"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(segments, initial_state, accumulate_spans, lambda acc: acc.spans)
