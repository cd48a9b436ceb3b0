"""Tests for chat formatting. All conversations and attachments are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from smeltery.llm.chat import (
    audit_conversations,
    count_expanded_tokens,
    format_conversations,
    wrap_text_as_parts,
)
from smeltery.llm.chat_template import (
    AttachmentCosts,
    ImagePart,
    TextPart,
    Transcript,
    read_turns,
    unescape,
)
from smeltery.llm.queries import PIECE_MODEL
from smeltery.llm.vocabularies import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import to_multiset, create_df

TURN_COLUMNS = "conv_id bigint, turn bigint, role string, text string"
PART_COLUMNS = "kind string, text string, uri string, width int, height int, seconds double, pages int"
FRAGMENTS = ["<", "/", "turn>", "<turn>", "</turn>\n", "image>", "\\", "\n", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT | st.none(), max_size=4)),
        max_size=4,
    )
)
def test_escaping_prevents_turn_and_attachment_injection(turns):
    transcript = Transcript(AttachmentCosts())
    for role, texts in turns:
        transcript.add_turn(
            role, [ImagePart() if t is None else TextPart(t) for t in texts], True
        )
    expected_turns = [(role, "".join(filter(None, texts))) for role, texts in turns]
    text = transcript.text
    assert list(read_turns(text)) == expected_turns
    assert text.count("<image>") == len(transcript.attachments)
    loss_text = "".join(
        unescape(text[start:end]) for start, end in transcript.loss_spans
    )
    assert loss_text == "".join(content for _, content in expected_turns)


def test_attachments_become_ordered_placeholders(spark):
    question = [
        {"kind": "text", "text": "See <image>: "},
        {"kind": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
        {"kind": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [{"text": "Here"}, {"kind": "image"}, {"kind": "text", "text": "!"}]
    schema = (
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_COLUMNS}>>"
    )
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    formatted_df = format_conversations(create_df(spark, schema, rows))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<turn>user\nSee <\\image>: <image><audio><document></turn>\n"
        "<turn>assistant\nHere<image>!</turn>\n"
        "<turn>user\n</turn>\n"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        ("image", "a.png", 25, 6),
        ("audio", "b.wav", 32, 38),
        ("document", "c.pdf", 39, 512),
        ("image", None, 77, 1),
    ]
    assert row.attachment_tokens == 557
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here", "!"]

    model_path = vocabulary_path(PIECE_MODEL)
    token_ids = SentencePieceProcessor(model_path).encode(
        re.split("<image>|<audio>|<document>", row.text)
    )
    assert to_multiset(count_expanded_tokens(formatted_df, model_path)) == to_multiset(
        [(1, 557 + sum(map(len, token_ids)))]
    )


@pytest.mark.parametrize("limits", [{}, {"block_turns": 4, "segment_chars": 60}])
def test_conversations_round_trip_for_any_block_and_segment_size(spark, limits):
    roles = ["user", "assistant", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "\\### Assistant: </turn> ok",
        "long </turn>\n" * 100_000,
    ]
    long_conversation = [(1, i - 3, roles[i % 3], text) for i, text in enumerate(texts)]
    tied_turns = [
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (2, 0, "user", "b"),
        (2, None, "x", ""),
    ]
    conversations = [long_conversation, tied_turns, [(None, 0, "user", "whose?")]]
    turns_df = create_df(
        spark, TURN_COLUMNS, [row for rows in conversations for row in reversed(rows)]
    )
    formatted_df = format_conversations(
        wrap_text_as_parts(with_clashing_columns(turns_df)), **limits
    )

    def build_expected_audit(rows):
        plain_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        loss_text = "".join(
            text or "" for _, _, role, text in rows if role == "assistant"
        )
        return (
            rows[0][0],
            len(rows),
            sha256(plain_text),
            len(loss_text),
            sha256(loss_text),
        )

    audit_df = audit_conversations(formatted_df).drop("formatted_chars")
    assert to_multiset(audit_df) == to_multiset(
        map(build_expected_audit, conversations)
    )


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(
        wrap_text_as_parts(create_df(spark, TURN_COLUMNS, []))
    )
    assert audit_conversations(formatted_df).count() == 0
