"""Format conversations for training and parse the output to audit it."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    lit,
    posexplode,
    split,
    struct,
)
from pyspark.sql.types import StructType

from smeltery.llm.chat_template import (
    PLACEHOLDER,
    AttachmentCosts,
    Transcript,
    part_of,
    read_turns,
    unescape,
)
from smeltery.llm.tasks import map_rows, text_or_empty
from smeltery.llm.token_counts import count_tokens

BLOCK_TURNS = 256
SEGMENT_CHARS = 1 << 20

_SEGMENT_SCHEMA = """
    block bigint, segment int, n_turns bigint, text string,
    loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<kind: string, uri: string, position: int, tokens: bigint>>,
    attachment_tokens bigint
"""
_PARSED_SEGMENT_SCHEMA = """
    block bigint, segment int, n_turns bigint, turns string, loss string, formatted_chars bigint
"""
_AUDIT_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


def _schema_with_conv_id(df: DataFrame, schema_ddl: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(schema_ddl)])


def wrap_text_as_parts(turns_df: DataFrame) -> DataFrame:
    """Wrap each turn's ``text`` in a single-element ``parts`` array, treating null as empty."""
    part = struct(lit("text").alias("kind"), text_or_empty().alias("text"))
    return turns_df.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns_df: DataFrame,
    costs: AttachmentCosts = AttachmentCosts(),
    trained_roles: Collection[str] = ("assistant",),
    block_turns: int = BLOCK_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Each part is a struct with a ``kind`` and its fields: ``text``, or a ``uri`` plus ``width``
    and ``height`` for images, ``seconds`` for audio or ``pages`` for documents. The output has
    the formatted ``text``, the ``loss_spans`` covering text from ``trained_roles``, the
    ``attachments`` in placeholder order, and their total token count.

    A typical conversation produces one row. Longer ones are partitioned into blocks of
    ``block_turns`` turn numbers, and a new row starts once a segment reaches ``segment_chars``.
    Turns are never split or dropped: ordering by ``block`` and ``segment`` reconstructs the
    conversation.

    Null roles and null parts are treated as empty. Null turn numbers sort last, and ties are
    broken by role and parts. Duplicate rows become duplicate turns. Rows with a null ``conv_id``
    form a single conversation. Empty input produces an empty result.
    """
    turn = col("turn").cast("bigint")
    block = coalesce(floor(turn / block_turns), lit((1 << 63) - 1)).alias("block")
    keyed_df = turns_df.select(
        "conv_id", block, turn, text_or_empty("role").alias("role"), "parts"
    )
    sort_keys = ["conv_id", "block", asc_nulls_last("turn"), "role", "parts"]
    sorted_df = (
        keyed_df.repartition("conv_id", "block")
        .sortWithinPartitions(*sort_keys)
        .drop("turn")
    )

    def build_transcripts(block_rows: Iterator[tuple]) -> Iterator[Transcript]:
        transcript = Transcript(costs)
        for _, _, role, parts in block_rows:
            if transcript.length >= segment_chars:
                yield transcript
                transcript = Transcript(costs)
            transcript.add_turn(
                role, map(part_of, filter(None, parts or ())), role in trained_roles
            )
        yield transcript

    def build_segments(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, block_rows in groupby(sorted_rows, itemgetter(0, 1)):
            for index, segment in enumerate(build_transcripts(block_rows)):
                n_tokens = sum(
                    attachment["tokens"] for attachment in segment.attachments
                )
                yield *key, index, segment.turns, segment.text, segment.loss_spans, segment.attachments, n_tokens

    return map_rows(
        sorted_df, build_segments, _schema_with_conv_id(keyed_df, _SEGMENT_SCHEMA)
    )


def count_expanded_tokens(formatted_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``n_tokens`` per conversation, counting each placeholder as its attachment's tokens.

    Each piece of text between placeholders is tokenized separately with a SentencePiece model.
    """
    pieces = posexplode(split("text", PLACEHOLDER.pattern)).alias("piece", "text")
    pieces_df = formatted_df.select("conv_id", "attachment_tokens", pieces)
    counts_df = count_tokens(
        pieces_df, model_path, keep=["conv_id", "attachment_tokens", "piece"]
    )
    total_tokens = expr(
        "sum(n_tokens + IF(piece = 0, attachment_tokens, 0)) AS n_tokens"
    )
    return counts_df.groupBy("conv_id").agg(total_tokens)


def _parse_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
    for *segment_key, text, spans in segments:
        turns = [f"{role}\n{content}\n" for role, content in read_turns(text)]
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        yield *segment_key, len(turns), "".join(turns), loss_text, len(text)


def _hash_conversations(segments: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_segments in groupby(segments, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for *_, count, turns_text, loss_text, length in conv_segments:
            turns_hash.update(turns_text.encode())
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + count
            loss_chars = loss_chars + len(loss_text)
            n_chars = n_chars + length
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse :func:`format_conversations` output into counts and checksums per conversation.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Segments are
    parsed in parallel, then hashed in order because SHA-256 is sequential.
    """
    segment_keys = ["conv_id", "block", "segment"]
    segments_df = formatted_df.select(*segment_keys, "text", "loss_spans")
    parsed_df = map_rows(
        segments_df,
        _parse_segments,
        _schema_with_conv_id(formatted_df, _PARSED_SEGMENT_SCHEMA),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(*segment_keys)
    return map_rows(
        sorted_df,
        _hash_conversations,
        _schema_with_conv_id(formatted_df, _AUDIT_SCHEMA),
    )
