"""Test generic operators against brute force. Tiny block and chunk sizes simulate huge groups."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lead, row_number

from smeltery.operators import (
    checks,
    history,
    joins,
    numbering,
    pairs,
    profiles,
    rows,
    skew,
)
from smeltery.operators.components import connected_components
from smeltery.schemas import DATE, TEXT, table
from tests.support import to_multiset, create_df, to_tuples


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def keys(spark, values, data_type="int"):
    return create_df(spark, f"k {data_type}", [(value,) for value in values])


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_match_global_row_number(spark, rng, partitions):
    values = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "B", "é"]))
        for _ in range(900)
    ]
    df = create_df(spark, "n int, s string", values + [(2, "a")] * 600).repartition(
        partitions
    )
    expected = df.select(row_number().over(Window.orderBy("s", "n")) + 9, "*")
    assert to_multiset(
        numbering.add_surrogate_key(df, ["s"], "key", start=10)
    ) == to_multiset(expected)


def test_add_surrogate_key_handles_empty_input(spark):
    assert numbering.add_surrogate_key(keys(spark, []), ["k"], "key").count() == 0


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_accumulate_across_blocks(spark, rng, by):
    positions = rng.sample(range(-300, 300), 200)
    values = [
        (rng.choice([None, "a", "a", "b"]), p, rng.choice([None, -4, 9]))
        for p in positions
    ]
    df = create_df(spark, "g string, p bigint, v int", values)
    expected = df.withColumn(
        "t", F.sum("v").over(Window.partitionBy(by).orderBy("p"))
    ).fillna(0, "t")
    assert to_multiset(
        numbering.add_running_totals(df, by, "p", block_bits=4, t="v")
    ) == to_multiset(expected)


def test_latest_per_key_treats_null_as_oldest(spark):
    morning = datetime(2024, 1, 1, 9)
    evening = datetime(2024, 1, 1, 17)
    versions = [(1, morning, "a"), (1, evening, "c"), (1, evening, "b"), (1, None, "a")]
    df = create_df(
        spark, "k int, at timestamp_ntz, v string", [*versions, (2, None, None)]
    )
    actual = history.latest_per_key(df, ["k"], ["at"], ["v"])
    assert to_multiset(actual) == to_multiset([(1, evening, "b"), (2, None, None)])


def test_close_validity_matches_unsalted_window(spark, rng):
    starts = [
        None,
        *(datetime(2020, 1, 1) + timedelta(hours=10 * n) for n in range(12)),
    ]
    values = [
        (rng.choice([None, 1, 1, 2]), rng.choice(starts), rng.randrange(3))
        for _ in range(400)
    ]
    df = create_df(spark, "k int, start timestamp_ntz, id int", values).repartition(9)
    next_start = lead("start").over(Window.partitionBy("k").orderBy("start", "id"))
    expected = df.withColumn("end", date_sub(next_start.cast("date"), 1))
    assert to_multiset(
        history.close_validity(df, ["k"], "start", ["id"], "end")
    ) == to_multiset(expected)


@pytest.mark.parametrize("page_size", [3, 1000])
def test_as_of_join_finds_latest_version(spark, rng, page_size):
    days = [None, *(date(2020, 1, 1) + timedelta(n) for n in range(40))]
    versions = [
        (rng.choice("AAAB"), rng.choice(days), rng.randrange(9)) for _ in range(40)
    ]
    events = list(itertools.product(["a ", "B", "B", "C", None], days))

    def get_version_as_of(key, day):
        if key is None or day is None:
            return None, None
        candidates = [
            v[1:]
            for v in versions
            if v[0] == key.strip().upper() and v[1] and v[1] <= day
        ]
        return max(candidates, default=(None, None))

    actual = history.as_of_join(
        create_df(spark, "k string, day date", events),
        "k",
        "day",
        create_df(spark, "vk string, start date, v int", versions),
        "vk",
        "start",
        ["v"],
        page_size,
    )
    assert to_multiset(actual) == to_multiset(
        (*event, *get_version_as_of(*event)) for event in events
    )


def test_lookup_normalizes_string_keys_and_returns_all_matches(spark):
    parent = create_df(spark, "k string, v int", [("AB ", 1), ("ab", 2), (None, 3)])
    actual = joins.lookup(
        keys(spark, ["aB", " ab", None], "string"), "k", parent, "k", ["v"]
    )
    assert to_multiset(actual) == to_multiset(
        [("aB", 1), ("aB", 2), (" ab", None), (None, None)]
    )


@pytest.mark.parametrize(
    ("kind", "hot", "rare"), [("string", "a ", "b"), ("bigint", 1, 2**40)]
)
def test_lookup_salts_hot_parent_key(spark, monkeypatch, kind, hot, rare):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    matches = [(hot, n) for n in range(95)] + [(rare, 0)]
    parent = create_df(spark, f"k {kind}, v int", matches).repartition(3)
    assert to_multiset(skew.hot_keys(parent, "k")) == to_multiset([(hot, 10)])
    actual = joins.lookup(
        keys(spark, [hot, rare, hot + rare, None], kind), "k", parent, "k", ["v"]
    )
    assert to_multiset(actual) == to_multiset(
        [*matches, (hot + rare, None), (None, None)]
    )


@pytest.mark.parametrize(
    ("parent", "not_in", "unmatched"),
    [
        ([1, 1], [2], [2, None]),
        ([1, None], [], [2, None]),
        ([], [1, 2, None], [1, 2, None]),
    ],
)
def test_anti_joins_differ_in_null_handling(spark, parent, not_in, unmatched):
    link = joins.Link(keys(spark, [1, 2, None]), "k", keys(spark, parent), "k")
    assert to_multiset(joins.not_in(*link)) == to_multiset(zip(not_in))
    assert to_multiset(joins.find_unmatched_rows(*link)) == to_multiset(zip(unmatched))
    assert to_multiset(checks.check_references(link)) == to_multiset(
        zip(unmatched[:-1])
    )
    assert checks.count_orphans(link).first().certain_orphans == len(not_in)


def test_repeat_rows_in_chunks(spark):
    actual = skew.repeat_rows(keys(spark, [0, 1, 4, 11, None]), "k", "copy", chunk=4)
    assert to_multiset(actual) == to_multiset(
        (k, copy) for k in (1, 4, 11) for copy in range(k)
    )


def test_conform_reorders_casts_and_enforces_text_limit(spark):
    row = (datetime(2020, 1, 2, 3), 1, "🌲" * 4)
    df = create_df(spark, "at timestamp_ntz, extra int, s string", [row])
    schema = table(s=TEXT, at=DATE)
    assert to_tuples(rows.conform(df, schema, text_limit=4)) == [
        ("🌲" * 4, date(2020, 1, 2))
    ]
    with pytest.raises(PySparkException, match="longer than 3 characters in s"):
        rows.conform(df, schema, text_limit=3).collect()


def test_primary_key_check_reports_single_null(spark):
    actual = checks.check_primary_key(keys(spark, [1, 1, 2, None]), ["k"])
    assert to_multiset(actual) == to_multiset([(1, 2), (None, 1)])


def test_whitespace_check_can_ignore_trailing_spaces(spark):
    actual = checks.check_whitespace(
        keys(spark, [" a", "b ", " c "], "string"), ["k"], "leading"
    )
    assert to_multiset(actual) == to_multiset(
        [("k", " a", "leading"), ("k", " c ", "both")]
    )


def test_date_order_check_compares_across_null_column(spark):
    df = create_df(
        spark, "a int, b int, c int", [(3, None, 2), (2, 2, 2), (None, None, 1)]
    )
    assert to_tuples(checks.check_date_order(df, ["a", "b", "c"])) == [(3, None, 2)]


def test_exact_medians(spark, rng):
    population = [-5, 1, 2, 7, 10**6, 10**9, 10**12]
    groups = {
        g: rng.choices(population, k=size)
        for size, g in enumerate([None, *range(30)], 1)
    }
    df = create_df(
        spark, "g int, v bigint", [(g, v) for g in groups for v in [*groups[g], None]]
    )
    actual = profiles.compute_exact_medians(df, ["g"], "v", "median")
    assert to_multiset(actual) == to_multiset(
        (g, float(statistics.median(groups[g]))) for g in groups
    )


@pytest.fixture
def baskets(rng) -> dict[int, list[int]]:
    sizes = [40, 40, 30, 12, 9, *(rng.randint(1, 5) for _ in range(150))]
    return {
        basket_id: sorted(rng.sample(range(40), size))
        for basket_id, size in enumerate(sizes)
    }


def create_basket_df(spark, baskets):
    return create_df(
        spark, "b int, item int", [(b, item) for b in baskets for item in baskets[b]]
    )


def count_all_pairs(baskets) -> Counter:
    return Counter(
        pair for items in baskets.values() for pair in itertools.combinations(items, 2)
    )


@pytest.mark.parametrize("chunk_size", [2, 1000])
def test_generate_pairs_within_groups(spark, baskets, chunk_size):
    actual = pairs.generate_pairs_within_groups(
        create_basket_df(spark, baskets), "b", "item", chunk_size
    )
    assert to_multiset(actual) == count_all_pairs(baskets)


@pytest.mark.parametrize(
    ("at_least", "chunk_size"), [(1, 8), (3, 8), (4, 35), (3, 1000)]
)
def test_frequent_pair_counts_are_exact_for_oversized_groups(
    spark, baskets, at_least, chunk_size
):
    actual = pairs.find_frequent_pairs(
        create_basket_df(spark, baskets), "b", "item", at_least, chunk_size
    )
    assert to_multiset(actual) == to_multiset(
        (*p, n) for p, n in count_all_pairs(baskets).items() if n >= at_least
    )


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("segments", [2, 8])
def test_find_pairs_one_edit_apart(spark, rng, segments):
    texts = {"".join(rng.choices("aé🌲", k=rng.randrange(7))) for _ in range(250)}
    texts |= {"x" * 700 + middle + "y" * 900 for middle in ("", "a", "b", "ab")}
    df = create_df(
        spark, "g int, t string", [(1, text) for text in texts] + [(2, "aé")]
    )
    expected = [(a, b) for a, b in itertools.permutations(texts, 2) if one_edit(a, b)]

    cross_pairs = pairs.find_pairs_one_edit_apart(df, df, ["g"], "t", "other", segments)
    assert to_multiset(cross_pairs) == to_multiset((1, a, b) for a, b in expected)
    self_join_pairs = pairs.find_pairs_one_edit_apart(
        df, None, ["g"], "t", "other", segments
    )
    assert to_multiset(
        sorted(row[1:]) for row in to_tuples(self_join_pairs)
    ) == to_multiset((a, b) for a, b in expected if a < b)


def test_connected_components_handles_long_chains(spark, rng):
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled_nodes),
        *((2099, leaf) for leaf in range(2000, 2099)),
        *[(3000, 3000), (3001, 3002), (3002, 3001), (3003, None)],
    ]
    members = defaultdict(set)
    for node in {node for a, b in edges if b is not None and a != b for node in (a, b)}:
        members[node // 1000].add(node)

    actual = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert to_multiset(actual) == to_multiset(
        (n, min(m)) for m in members.values() for n in m if n != min(m)
    )
