import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.decontamination import SHARD_BYTES, benchmark_hits, drop_contaminated
from smeltery.llm.words import sizes_to_offsets
from smeltery.llm.wu_manber import PatternSet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df

ITEM_COLUMNS = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    word_lists = [generate_random_words(rng, 30) for _ in range(12)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(word_lists)]
    items += [
        items[2],
        (100, items[2][1]),
        (None, " ".join(word_lists[0][:4])),
        (20, "ONE, two"),
    ]
    items += [(21, "école"), (22, None), (23, "?!"), (24, "x"), (25, "a " * 12)]
    texts = [*EDGE_CASE_TEXTS, "a " * 9, "a " * 40, "one", "two", "someone twofold"]
    for words in word_lists * 3:
        start = rng.randrange(20)
        excerpt = words[start : start + rng.randint(8, 14)]
        padding = [generate_random_words(rng, rng.choice([0, 200])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n", "_"])
            .join(padding[0] + excerpt + padding[1])
            .title()
        )
    texts.append(
        " ".join(generate_random_words(rng, 30_000) + word_lists[0] + word_lists[2])
    )
    return [*enumerate(texts), (None, items[5][1]), *[(-1, items[6][1])] * 2], items


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text("ab", max_size=60),
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 40))),
)
def test_search_finds_every_occurrence(base_text, spans):
    text = base_text.encode() * 25
    patterns = [text[start : start + length] or b"c" for start, length in spans]
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    actual = PatternSet(b"".join(patterns), offsets[:-1], offsets[1:]).occurrences(text)
    indexed_patterns = list(enumerate(patterns))
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in indexed_patterns
        if text.startswith(pattern, pos)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 700])
def test_hits_match_brute_force_for_any_shard_size(spark, corpus, shard_bytes):
    rows, items = corpus
    benchmark_df = with_clashing_columns(create_df(spark, ITEM_COLUMNS, items))
    actual = benchmark_hits(
        documents(spark, rows), benchmark_df, shard_bytes=shard_bytes
    ).collect()
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("item_count", [0, 100])
def test_drop_contaminated_preserves_clean_rows(spark, corpus, item_count):
    rows, items = corpus[0], corpus[1][:item_count]
    docs_df = with_clashing_columns(documents(spark, rows))
    clean_rows = [row for row in rows if not brute_force(row[1], items)[1]]
    result_df = drop_contaminated(docs_df, create_df(spark, ITEM_COLUMNS, items))
    assert to_multiset(result_df) == to_multiset(
        with_clashing_columns(documents(spark, clean_rows))
    )
