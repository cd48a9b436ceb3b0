"""Test token counts and byte-level BPE against the reference libraries, SentencePiece and tiktoken."""

import base64
import random
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from smeltery.llm import byte_bpe
from smeltery.llm.queries import BYTE_RANKS, PIECE_MODEL
from smeltery.llm.token_counts import TokenCounter, count_merges, count_tokens
from smeltery.llm.vocabularies import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_multiset, create_df

TEXTS = st.lists(st.text() | st.text(" \n\tathes'é語▁.1-"), max_size=6)
LONG_WORDS = [
    "b" + "a" * 50_001,
    " " * 5_000 + "-" * 10_001 + "=" * 97,
    "".join(random.Random(1).choices("abcdeé語", k=20_000)),
    "1234567" * 3_000,
]


def read_vocabulary(name):
    return Path(vocabulary_path(name)).read_bytes()


def build_tiktoken_encoding(name):
    lines = map(bytes.split, read_vocabulary(name).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rows(small_folder):
    corpus_texts = pq.read_table(f"{small_folder}/documents.parquet")[
        "text"
    ].to_pylist()
    texts = corpus_texts + EDGE_CASE_TEXTS + LONG_WORDS + [" ".join(corpus_texts * 4)]
    return [*enumerate(texts), *[(None, "a")] * 2]


@pytest.fixture(scope="module")
def counters():
    model = read_vocabulary(PIECE_MODEL)
    return TokenCounter(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    return byte_bpe.Codec(read_vocabulary(request.param)), build_tiktoken_encoding(
        request.param
    )


def test_merges_apply_by_lowest_rank_then_leftmost_position():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 1, "abcd": 0}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2


@settings(deadline=None, max_examples=300, database=None)
@given(TEXTS)
def test_token_counts_match_sentencepiece(counters, texts):
    counter, reference = counters
    assert counter.count(texts).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


def test_count_tokens_returns_byte_and_token_counts_per_row(spark, counters, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(counters[1].encode(text)))
        for doc_id, text in texts
    ]
    assert to_multiset(
        count_tokens(docs_df, vocabulary_path(PIECE_MODEL))
    ) == to_multiset(expected)


@settings(deadline=None, max_examples=60, database=None)
@given(TEXTS)
def test_encoding_matches_tiktoken(codecs, texts):
    codec, reference = codecs
    encoded = codec.encode(texts)
    ids = [np.frombuffer(buffer, byte_bpe.ID_TYPE).tolist() for buffer in encoded]
    assert ids == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_of_recent_unicode_letters_matches_tiktoken(codecs):
    codec, reference = codecs
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x40000))))
    text = " ".join(
        f"{char}'s" for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    (encoded,) = codec.encode([text])
    assert (
        encoded == np.array(reference.encode_ordinary(text), byte_bpe.ID_TYPE).tobytes()
    )


def test_dataframe_encode_decode_round_trip(spark, rows):
    reference = build_tiktoken_encoding(BYTE_RANKS)
    path = vocabulary_path(BYTE_RANKS)
    encoded_df = byte_bpe.encode(with_clashing_columns(documents(spark, rows)), path)
    expected = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode())
        for doc_id, text in rows
        for ids in [reference.encode_ordinary(text or "")]
    ]
    assert to_multiset(
        byte_bpe.decode(encoded_df, path, keep=encoded_df.columns)
    ) == to_multiset(expected)


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    df = create_df(spark, "doc_id bigint, token_ids binary", [(1, None)])
    assert to_multiset(byte_bpe.decode(df, vocabulary_path(BYTE_RANKS))) == to_multiset(
        [(1, b"")]
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        byte_bpe.Codec(read_vocabulary(BYTE_RANKS)).decode(
            [np.array([5, 60_000], "<u4").tobytes()]
        )
