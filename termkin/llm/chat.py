"""Build training samples from multi-speaker conversations, one sample per participant.

Each sample renders one participant as the assistant and the others as named users, and masks the
loss to that participant's turns. Every participant turn is therefore trained on exactly once.
"""

from __future__ import annotations

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from termkin.llm.subwords import SubwordTokenizer
from termkin.llm.tables import with_struct_fields
from termkin.llm.texts import blockwise_udf, share, to_struct_array, sanitize_text
from termkin.operators.windows import RunningAggregate, with_running_aggregates


class ChatTemplate(NamedTuple):
    """Message format: `start`, the role, a newline, the text, `end` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    own_role: str = "assistant"
    other_role: str = "user name="
    system_role: str = "system"


def render_per_speaker(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    context_turns: int = 64,
    opening_turns: int = 16,
) -> DataFrame:
    """Render rows (conv_id, turn, <speaker_col>, text) once per conversation participant.

    Returns (conv_id, part, speaker, n_turns, text, trained). `trained` lists the (start, end)
    spans, as zero-based character offsets, that cover the speaker's text and end tokens. No sample
    is generated for the system speaker.

    Conversations longer than `max_turns` are split into parts. Each later part is prefixed with
    only the conversation's first `opening_turns` system turns and the preceding `context_turns`
    turns. This bounds row size and keeps the output linear in conversation length. Carried-over
    turns are excluded from `trained` and `n_turns`. Parts with only system turns produce no rows,
    and empty input produces empty output.

    Turns are ordered by turn number (nulls last), speaker and text. Duplicate rows are preserved.
    A null speaker becomes "unknown", null text becomes an empty string, and rows with a null
    conv_id are dropped. The template's special tokens are escaped in texts and names by inserting
    a space, which prevents turn injection. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    if min(context_turns, opening_turns) < 0:
        raise ValueError("context_turns and opening_turns must not be negative")
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.when(F.isnull(speaker_col), "unknown")
        .otherwise(sanitize_text(speaker_col))
        .alias("speaker"),
        _escape_special_tokens(sanitize_text(), template).alias("text"),
    )
    turns = turns.withColumn("is_system", F.col("speaker") == system_speaker)
    name = _escape_special_tokens(
        F.regexp_replace("speaker", r"\s", "_"), template
    ).alias("name")
    aggregates = {
        "place": RunningAggregate("sum", "1"),
        "total": RunningAggregate("sum", "1", "all"),
        "system_place": RunningAggregate("sum", "int(is_system)"),
    }
    first_part = F.expr(f"place DIV {max_turns}")
    is_opening = f"is_system AND system_place < {opening_turns}"
    visible_until = f"if({is_opening}, total, place + {context_turns})"
    last_part = F.expr(f"least({visible_until}, total - 1) DIV {max_turns}")
    turn_struct = F.struct(
        "place", "speaker", name, "text", (first_part == F.col("part")).alias("is_new")
    )
    parts = (
        with_running_aggregates(
            turns, ["conv_id"], ["isnull(turn)", "turn", "speaker", "text"], aggregates
        )
        .withColumn("part", F.explode(F.sequence(first_part, last_part)))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )
    new_turns = F.filter("turns", lambda turn: turn["is_new"])
    participants = F.array_remove(
        F.array_distinct(new_turns["speaker"]), system_speaker
    )

    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"] == F.col("speaker")
        role = (
            F.when(is_assistant, template.own_role)
            .when(turn["speaker"] == system_speaker, template.system_role)
            .otherwise(F.concat(F.lit(template.other_role), turn["name"]))
        )
        reply = F.concat(turn["text"], F.lit(template.end))
        message = F.concat(F.lit(template.start), role, F.lit("\n"), reply, F.lit("\n"))
        n_trained = F.when(is_assistant & turn["is_new"], F.length(reply))
        return F.struct(message.alias("text"), n_trained.alias("n_trained"))

    samples = parts.withColumn("speaker", F.explode(participants))
    return samples.withColumn("messages", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        "speaker",
        F.size(new_turns).cast("long").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        _trained_spans(F.col("messages")).alias("trained"),
    )


def with_loss_masks(samples: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    """Add or replace `ids` (little-endian 32-bit) and `loss_mask` (one byte per id, 1 if trained).

    Prompts and replies are tokenized separately, as at inference time, so no token crosses a mask
    boundary. Long texts are not truncated, null text produces no ids, and a null `trained` gives
    an all-zero mask. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output.
    """
    tokenizer_bc = share(samples.sparkSession, tokenizer)

    def encode(texts: pa.Array, trained_spans: pa.Array) -> pa.Array:
        starts, ends = (
            RaggedArray.from_lists(trained_spans, field) for field in ("start", "end")
        )
        segments = [
            text[start:end].encode()
            for text, *spans in zip(texts.to_pylist(), starts, ends, strict=True)
            for start, end in pairwise(
                [0, *chain(*zip(*spans, strict=True)), len(text)]
            )
        ]
        ids = tokenizer_bc.value.encode(RaggedArray.from_bytes(segments))
        segment_counts = 2 * ends.lengths + 1
        is_trained = np.repeat(
            concat_ranges(0, segment_counts) % 2, ids.lengths
        ).astype(np.uint8)
        ids = ids.merge(lengths_to_offsets(segment_counts))
        return to_struct_array(
            ids=ids.to_binary(),
            loss_mask=RaggedArray(is_trained, ids.offsets).to_binary(),
        )

    encoded = blockwise_udf(encode, "ids binary, loss_mask binary")(
        sanitize_text(), "trained"
    )
    return with_struct_fields(samples, encoded, ["ids", "loss_mask"])


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in filter(None, (template.start, template.end)):
        text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return text


def _trained_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        length = acc["length"] + F.length(message["text"])
        end = length - 1
        span = F.struct((end - message["n_trained"]).alias("start"), end.alias("end"))
        spans = F.when(F.isnull(message["n_trained"]), acc["spans"]).otherwise(
            F.concat(acc["spans"], F.array(span))
        )
        return F.struct(length.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans)["spans"]
