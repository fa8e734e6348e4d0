"""Format conversations for training: templated text, a loss mask, attachments and token counts.

Messages are ``(conv_id, turn, role, parts)`` rows; other columns are ignored. Each row is one turn,
including duplicate rows. Turns are ordered by ``turn`` with nulls last, and ties are broken by role and
then content. A null role, text or parts list is treated as empty, and rows with a null id form one
conversation. Text is never truncated, and empty input produces an empty result.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.batches import BATCH_BYTES
from earshot.llm.chat_template import (
    CHARS_PER_TURN,
    TOKENS_PER_TURN,
    AttachmentTokenCosts,
    TurnWriter,
    escape,
    parse_turns,
    unescape,
)
from earshot.llm.columns import coalesce_text
from earshot.llm.tokens import TokenCounter, broadcast_tokenizer
from earshot.operators.skew import broadcast_if_small, join_lookup_table

# Only ``type`` is required; a table may omit fields that none of its parts use.
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
SEGMENT_SCHEMA = """
    conv_id bigint, block bigint, piece bigint, formatted string, n_turns bigint,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>,
    n_tokens bigint
"""
AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_attachments bigint, n_tokens bigint
"""
ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatFormat:
    """Formatting options, including the roles in the loss mask and the token costs of attachments.

    A segment holds turns from one block of ``block_turns`` turn numbers, and is closed early once it
    reaches ``segment_chars`` characters. ``tokenizer`` is a path passed to ``tokens.broadcast_tokenizer``.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    expansion: AttachmentTokenCosts = AttachmentTokenCosts()
    block_turns: int = 256
    segment_chars: int = 1 << 20
    tokenizer: str | None = None


class Segment:
    """A buffer that accumulates consecutive formatted turns of one conversation within a task."""

    def __init__(self, *key: int | None) -> None:
        self.key, self.n_chars = key, 0
        self.turns = []
        self.plain_texts = []
        self.loss_spans = []
        self.attachments = []

    def add(self, role: str, parts: list | None, chat_format: ChatFormat) -> None:
        """Append one turn."""
        writer = TurnWriter(role, chat_format.expansion)
        for part in parts or ():
            writer.visit(part)
        turn, offset = writer.finish(), self.n_chars
        self.turns.append(turn)
        self.n_chars += len(turn)
        self.plain_texts += [
            escape(role),
            *(turn[start:end] for start, end in writer.spans),
        ]
        self.attachments += [
            (part_type, uri, offset + start, cost)
            for part_type, uri, start, cost in writer.attachments
        ]
        if role in chat_format.loss_roles:
            self.loss_spans += [
                (offset + start, offset + end) for start, end in writer.spans
            ]

    def row(self, n_text_tokens: int) -> tuple:
        """Return the segment as an output row, given the token count of its ``plain_texts``."""
        n_tokens = (
            n_text_tokens
            + TOKENS_PER_TURN * len(self.turns)
            + sum(cost for *_, cost in self.attachments)
        )
        return (
            *self.key,
            "".join(self.turns),
            len(self.turns),
            self.loss_spans,
            self.attachments,
            n_tokens,
        )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages with a single text part."""
    part = F.struct(F.lit("text").alias("type"), coalesce_text("text").alias("text"))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_chats(
    messages: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format conversations into rows of ``SEGMENT_SCHEMA`` plus a ``whole`` flag.

    A conversation of typical length produces one row, flagged ``whole``. A very long one is split across
    tasks; order its rows by ``block`` (nulls last) and ``piece`` to reassemble it. Offsets are in code
    points of ``formatted``. ``n_tokens`` counts each tag as one token and each attachment at its
    expanded size.
    """
    load_counter = broadcast_tokenizer(messages.sparkSession, chat_format.tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def format_turns(df: DataFrame, whole: bool) -> DataFrame:
        max_chars = math.inf if whole else chat_format.segment_chars

        def format_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counter = None
            for segments in _batch_segments(
                _build_segments(_rows(batches), chat_format, max_chars)
            ):
                counter = counter or load_counter()
                yield _to_record_batch(
                    map(Segment.row, segments, _count_text_tokens(segments, counter)),
                    schema,
                )

        sorted_df = df.repartition("conv_id", "block").sortWithinPartitions(df.columns)
        return sorted_df.mapInArrow(format_partition, SEGMENT_SCHEMA).withColumn(
            "whole", F.lit(whole)
        )

    block = F.expr(f"turn div {chat_format.block_turns}").alias("block")
    turns = messages.select(
        F.col("conv_id").cast("bigint"),
        block,
        "turn",
        coalesce_text("role").alias("role"),
        "parts",
    )
    long_ids = broadcast_if_small(
        _find_long_conversations(turns, chat_format.segment_chars)
    )
    short_df, long_df = (
        join_lookup_table(turns, long_ids, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    # The flag is a literal in each branch of the union, so filtering on it prunes the other branch.
    return format_turns(short_df, whole=True).union(format_turns(long_df, whole=False))


def audit_chats(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and return checksums and counts of the training input, as ``AUDIT_SCHEMA``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text under the loss mask. Whole conversations are processed
    without a shuffle. A digest must be computed in order, so the segments of a long conversation are
    streamed through a single task, which keeps only a few in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda segment: segment["conv_id"])
        audits = (
            (conv_id, *_audit_conversation(conv_segments))
            for conv_id, conv_segments in conversations
        )
        return (
            _to_record_batch(rows, schema) for rows in batched(audits, ROWS_PER_BATCH)
        )

    long_df = segments.where("NOT whole").repartition("conv_id")
    sorted_df = long_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "piece"
    )
    return (
        segments.where("whole")
        .mapInArrow(audit_partition, AUDIT_SCHEMA)
        .union(sorted_df.mapInArrow(audit_partition, AUDIT_SCHEMA))
    )


def _find_long_conversations(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Return the ids of conversations that span multiple blocks or whose estimated size exceeds ``segment_chars``."""
    turn_chars = (
        F.length("role")
        + F.length(coalesce_text(F.col("parts").cast("string")))
        + CHARS_PER_TURN
    )
    has_multiple_blocks = (F.min("block") < F.max("block")) | F.count("block").between(
        1, F.count("*") - 1
    )
    flagged_df = turns.groupBy("conv_id").agg(
        (has_multiple_blocks | (F.sum(turn_chars) > segment_chars)).alias("is_long")
    )
    return flagged_df.where("is_long").select("conv_id")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def _build_segments(
    messages: Iterable[dict], chat_format: ChatFormat, max_chars: float
) -> Iterator[Segment]:
    for key, turns in groupby(
        messages, lambda message: (message["conv_id"], message["block"])
    ):
        segment = Segment(*key, 0)
        for message in turns:
            if segment.n_chars >= max_chars:
                yield segment
                segment = Segment(*key, segment.key[-1] + 1)
            segment.add(message["role"], message["parts"], chat_format)
        yield segment


def _batch_segments(segments: Iterable[Segment]) -> Iterator[list[Segment]]:
    """Group segments into batches large enough to amortize a tokenizer call."""
    batch, n_chars = [], 0
    for segment in segments:
        batch.append(segment)
        n_chars += segment.n_chars
        if n_chars >= BATCH_BYTES:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _count_text_tokens(segments: list[Segment], counter: TokenCounter) -> list[int]:
    texts = pa.array(
        [segment.plain_texts for segment in segments], pa.list_(pa.string())
    )
    return np.add.reduceat(
        counter.count(texts.flatten()), texts.offsets.to_numpy()[:-1]
    ).tolist()


def _audit_conversation(segments: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_attachments = n_tokens = 0
    for segment in segments:
        formatted = segment["formatted"]
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(formatted)
        n_attachments += len(segment["attachments"])
        n_tokens += segment["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_attachments,
        n_tokens,
    )
