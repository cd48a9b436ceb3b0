import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.divide_skip import InvertedIndex, Tile
from smeltery.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from smeltery.llm.words import sizes_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import to_multiset

SETS = st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=25)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(node_sets, threshold):
    labels = {node: node for node, _ in node_sets}
    for (a, x), (b, y) in combinations(node_sets, 2):
        if x and labels[a] != labels[b] and len(x & y) >= threshold * len(x | y):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force(rows, join_settings):
    sets = [
        (doc_id, shingle_set(text, join_settings.shingle_words))
        for doc_id, text in rows
    ]
    labels = components(
        [pair for pair in sets if pair[0] is not None], join_settings.ratio
    )
    return [(doc_id, len(shingles), labels.get(doc_id)) for doc_id, shingles in sets]


def brute_force_join(rows, join_settings):
    def is_similar(x, y):
        return len(x & y) >= threshold * len(x | y)

    sets = [
        (doc_id, frozenset(shingle_set(text, join_settings.shingle_words)))
        for doc_id, text in rows
    ]
    threshold = join_settings.ratio
    candidates = [(doc_id, x) for doc_id, x in sets if x and doc_id is not None]
    canonical_ids = {
        x: min(doc_id for doc_id, y in candidates if x == y) for _, x in candidates
    }
    members = [
        (doc_id, len(x), doc_id, 0) for doc_id, x in sets if not x or doc_id is None
    ]
    members += [
        (
            doc_id,
            len(x),
            canonical_ids[x],
            sum(is_similar(x, y) for _, y in candidates) - 1,
        )
        for doc_id, x in candidates
    ]
    pairs = [
        (*sorted([canonical_ids[x], canonical_ids[y]]), len(x & y) / len(x | y))
        for x, y in combinations(canonical_ids, 2)
        if is_similar(x, y)
    ]
    return members, pairs


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for i, word in zip(
        rng.sample(range(len(words)), edit_count),
        generate_random_words(rng, edit_count),
    ):
        words[i] = word
    return words


def generate_near_duplicate_corpus(seed):
    """Generate near duplicates above and below the similarity threshold.

    Includes a dense cluster, edited copies of its members, a chain of edits and truncated copies.
    """
    rng = random.Random(seed)
    original = generate_random_words(rng, 120)
    shared_prefix = generate_random_words(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(120)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2)) for _ in range(60)
    ]
    texts += [original[:length] for length in range(40, 120, 6)]
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(0, 12))
        for _ in range(40)
    ]
    texts.append(generate_random_words(rng, 150))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(40)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, *rows[:3], (None, texts[0]), (rows[200][0], texts[250])]


@settings(deadline=None, max_examples=300, database=None)
@given(SETS, st.data())
def test_search_returns_candidates_meeting_minimum_overlap(sets, data):
    elements = np.array([element for s in sets for element in s], np.uint64)
    index = InvertedIndex(elements, sizes_to_offsets([len(s) for s in sets]))
    min_overlaps = np.array([data.draw(st.integers(1, len(sets[0]))) for _ in sets])
    candidate_mask = bytearray([True, *(data.draw(st.booleans()) for _ in sets[1:])])
    overlaps = enumerate(len(s & sets[0]) for s in sets)
    expected = [
        (i, overlap)
        for i, overlap in overlaps
        if candidate_mask[i] and overlap >= min_overlaps[i]
    ]
    assert list(index.search(0, min_overlaps, candidate_mask)) == expected


@settings(deadline=None, max_examples=300, database=None)
@given(SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_tile_components_match_brute_force(sets, threshold):
    tile = Tile([np.array(list(s), np.uint64) for s in sets], threshold)
    actual = tile.links(np.arange(len(sets)), range(len(sets)))
    assert actual.tolist() == list(
        components(list(enumerate(sets)), threshold).values()
    )


@pytest.mark.parametrize(
    "wanted",
    [
        JoinSettings(),
        JoinSettings(3, 0.9, tile_documents=5, tile_shingles=2000),
        JoinSettings(5, 0.8, tile_documents=8, tile_shingles=3000, sketch_bits=2),
    ],
)
def test_groups_match_brute_force_for_any_tile_size(spark, wanted):
    rows = generate_near_duplicate_corpus(wanted.tile_documents)
    result_df = near_duplicate_groups(documents(spark, rows), wanted)
    assert to_multiset(result_df) == to_multiset(brute_force(rows, wanted))


@pytest.mark.parametrize(
    "wanted", [JoinSettings(), JoinSettings(3, 0.9, tile_shingles=2000)]
)
def test_pairs_and_link_counts_match_brute_force(spark, wanted):
    rows = generate_near_duplicate_corpus(wanted.shingle_words)
    result = similarity_join(with_clashing_columns(documents(spark, rows)), wanted)
    expected_docs, expected_pairs = brute_force_join(rows, wanted)
    assert len(expected_pairs) > 100
    assert to_multiset(result.pairs) == to_multiset(expected_pairs)
    assert to_multiset(result.documents) == to_multiset(expected_docs)


def test_similarity_join_returns_empty_results_for_empty_input(spark):
    assert [df.count() for df in similarity_join(documents(spark, []))] == [0, 0]


def test_drop_near_duplicates_compares_full_text_with_inclusive_threshold(spark):
    rng = random.Random(1)
    short_doc = generate_random_words(rng, 104)
    long_doc = generate_random_words(rng, 200_000)
    texts = [
        short_doc,
        short_doc[:84],
        long_doc,
        long_doc[:100_000] + generate_random_words(rng, 50_000),
        long_doc[9:],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [
        (5, " ".join(short_doc[21:])),
        (6, None),
        (7, ""),
        (None, "a"),
        (8, "a b"),
        (8, "a b"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in (0, 2, 3, 5, 6, 7, None, 8)
    )
