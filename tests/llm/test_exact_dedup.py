import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from smeltery.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, hash_128
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_multiset

LONG = "word " * 200_000
ROWS = [
    *enumerate(
        EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[::2]
        + ["one two", "one\ntwo", LONG, LONG + " ", LONG + "."]
    ),
    (None, "one"),
    (None, "only without an id"),
    (None, "only  without an id"),
    *[(-5, "a repeated row")] * 3,
    (-5, "one"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("content_hash", [hash_128, lambda text: length(text) % 3])
def test_groups_are_exact_even_if_hashes_collide(spark, content_hash):
    result_df = exact_duplicates(documents(spark, ROWS), content_hash=content_hash)
    assert to_multiset(result_df.drop("content_hash")) == to_multiset(brute_force(ROWS))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        row[:1] for row in brute_force(ROWS) if row[3]
    )
