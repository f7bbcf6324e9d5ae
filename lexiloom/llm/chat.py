"""Format conversation rows as training text with a loss mask, using only Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into a message, and the messages are rendered with a chat template. The output parses losslessly.
"""

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from lexiloom.execution.joins import LookupJoin
from lexiloom.execution.running import with_prefix_sum
from lexiloom.execution.snapshots import Snapshot
from lexiloom.llm.documents import text_or_empty

_BACKSLASH = "\\"
_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_ROLES_SCHEMA = "struct<before: string, after: string>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, ``body``, texts joined by ``separator``, then ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control token, so message content cannot inject a turn.
    """

    start: str = "[INST]"
    body: str = "[/INST]"
    separator: str = "[SEP]"
    end: str = "</s>"

    def __post_init__(self):
        tokens = astuple(self)
        if (
            any(len(token) < 2 or _BACKSLASH in token for token in tokens)
            or any(token[0] in other[1:] for token in tokens for other in tokens)
            or any(token.startswith(other) for token, other in permutations(tokens, 2))
        ):
            raise ValueError(
                "control strings need two characters, no backslash and no overlap"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in a text."""
        for token in (_BACKSLASH, *astuple(self)):
            text = replace(text, lit(token), lit(token[0] + _BACKSLASH + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = 1 << 22,
    part_turns: int = 2048,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each
    ``trained_role`` text. Each conversation produces one row with ``part`` 0, unless it is too long
    for a single value, in which case it is split into parts of about ``part_chars`` characters and
    at most ``part_turns`` turns. Turns are never split or dropped, but a message may span parts, so
    concatenating the parts in order gives the same text regardless of part size.

    Null texts and roles are treated as empty strings. Turns are sorted by number (nulls last), role
    and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input gives an empty result.
    """
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    entries = _with_parts(
        turns.select("conv_id", entry.alias("entry")), part_chars, part_turns
    )
    group_cols = [column for column in ("conv_id", "part") if column in entries.columns]
    grouped_turns = entries.groupBy(*group_cols).agg(
        sort_array(collect_list("entry")).alias("turns"),
        (
            F.max("neighbours")
            if "part" in group_cols
            else lit(None).cast(_ROLES_SCHEMA)
        ).alias("neighbours"),
    )
    messages = grouped_turns.withColumn("messages", _merge_adjacent_turns(col("turns")))
    segments = _render_segments(
        col("messages"), col("neighbours"), template, trained_role
    )
    return messages.withColumn("pieces", segments).select(
        "conv_id",
        "part" if "part" in group_cols else lit(0).cast("long").alias("part"),
        array_join("pieces.text", "").alias("text"),
        _loss_mask_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original, unmerged ``(role, text)`` turns.

    If a part starts mid-message, that message's turns have a null role. Their actual role is that
    of the last turn in the previous part.
    """

    def parse_message(message: Column) -> Column:
        has_header = ~message.startswith(template.separator)
        header = substring_index(message, template.body, 1)
        role = when(
            has_header, template.unescape(substr(header, lit(len(template.start) + 1)))
        )
        continuation = substr(message, lit(len(template.separator) + 1))
        body = when(has_header, substring_index(message, template.body, -1)).otherwise(
            continuation
        )
        return transform(
            split(body, re.escape(template.separator)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split(formatted, re.escape(template.end)), "")
    return flatten(transform(messages, parse_message))


def extract_masked_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss mask span."""
    return transform(
        spans,
        lambda span: template.unescape(
            substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def _with_parts(entries: DataFrame, part_chars: int, part_turns: int) -> DataFrame:
    """Add ``part`` if any conversation needs splitting, without collecting it in a single task.

    Each part of a split conversation gets an extra row with a null ``entry`` and its ``neighbours``.
    """
    turn_size = greatest(F.length("entry.text"), lit(-(-part_chars // part_turns)))
    keyed = entries.withColumn("key", struct("conv_id"))
    conversation_sizes = keyed.groupBy("key").agg(F.sum(turn_size).alias("load"))
    oversized_keys = Snapshot(
        conversation_sizes.filter(col("load") > part_chars).select("key")
    )
    if not oversized_keys.rows:
        return entries
    lookup_join = LookupJoin(keyed, oversized_keys.frame, "key")
    oversized, regular = (
        lookup_join.join(oversized_keys.frame, how)
        for how in ("left_semi", "left_anti")
    )
    with_offsets = with_prefix_sum(
        oversized, "part", turn_size, ["entry"], within=["conv_id"]
    )
    split_entries = with_offsets.withColumn("part", floor(col("part") / part_chars))
    all_entries = regular.withColumn("part", lit(0)).unionByName(split_entries)
    return all_entries.unionByName(
        _adjacent_roles(split_entries), allowMissingColumns=True
    )


def _adjacent_roles(split_entries: DataFrame) -> DataFrame:
    """Return ``(conv_id, part, neighbours)``: the roles just ``before`` and ``after`` each part."""
    sort_key = col("entry").dropFields("text")
    boundary_roles = split_entries.groupBy("conv_id", "part").agg(
        F.min(sort_key)["role"].alias("first"), F.max(sort_key)["role"].alias("last")
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    prev_role = lag("last").over(part_window)
    next_role = lead("first").over(part_window)
    roles = struct(prev_role.alias("before"), next_role.alias("after"))
    return boundary_roles.select("conv_id", "part", roles.alias("neighbours"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, one per run of consecutive turns with the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return struct(turn["role"].alias("role"), texts.alias("texts"))

        last_message = try_element_at(messages, lit(-1))
        merged_message = build_message(
            array_append(last_message["texts"], turn["text"])
        )
        return when(
            last_message["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged_message),
        ).otherwise(array_append(messages, build_message(array(turn["text"]))))

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), append_turn)


def _render_segments(
    messages: Column, adjacent_roles: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Render messages as ``(text, trained)`` segments, including control tokens."""

    def build_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_message(message: Column, message_index: Column) -> Column:
        role, texts = message["role"], message["texts"]
        header = concat(lit(template.start), template.escape(role), lit(template.body))
        continues_previous = (message_index == 0) & (role == adjacent_roles["before"])
        continues_in_next = (message_index == size(messages) - 1) & (
            role == adjacent_roles["after"]
        )
        turn_segments = transform(
            texts,
            lambda text, index: array(
                build_segment(
                    when(
                        (index > 0) | continues_previous, template.separator
                    ).otherwise(header)
                ),
                build_segment(template.escape(text), role == trained_role),
            ),
        )
        end_token = when(continues_in_next, "").otherwise(template.end)
        return array_append(flatten(turn_segments), build_segment(end_token))

    return flatten(transform(messages, render_message))


def _loss_mask_spans(segments: Column) -> Column:
    def build_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        offset = acc["offset"]
        spans = acc["spans"]
        length = F.length(segment["text"])
        span = struct(offset.alias("start"), length.alias("length"))
        updated_spans = when(segment["trained"], array_append(spans, span)).otherwise(
            spans
        )
        return build_state(offset + length, updated_spans)

    return aggregate(
        segments, build_state(lit(0), array().cast(_SPANS_SCHEMA)), update_state
    )["spans"]
