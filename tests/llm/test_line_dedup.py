import random
from collections import defaultdict

import pytest

from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.line_index import LineIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import to_multiset, final_plan, create_df

COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
NOTICE = "A notice that many pages carry"


def brute_force(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").encode().split(b"\n"):
            if doc_id is not None and len(line.strip().decode()) >= 20:
                doc_ids_by_line[line.strip().lower()].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        doc_id_sets = [doc_ids_by_line[line.encode().strip().lower()] for line in lines]
        kept_lines = [
            line
            for line, ids in zip(lines, doc_id_sets)
            if len(ids) < 3 or doc_id in (None, max(ids))
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def generate_rows_with_shared_lines():
    rng = random.Random(5)
    line_pool = [
        " ".join(generate_random_words(rng, rng.randint(2, 6))) for _ in range(150)
    ]
    line_pool += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f"\u00a0{NOTICE}",
    ] * 2
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        NOTICE,
        f"{NOTICE}\nshort\n" * 50_000,
        "a line of one document only\n" * 5,
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    return [
        *rows,
        *rows[:5] * 2,
        (None, NOTICE),
        (rows[0][0], f"another text\n{NOTICE}"),
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_line_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    rows = generate_rows_with_shared_lines()
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_repeated_lines(docs_df, batches=batches)
    assert sorted(deduplicated_df.columns) == sorted([*docs_df.columns, "n_dropped"])
    assert to_multiset(
        deduplicated_df.filter("lines = 'extra'").select(COLUMNS)
    ) == to_multiset(brute_force(rows))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that deduplicates lines against an index that persists for the test."""

    def deduplicate_batch(rows):
        index = LineIndex(spark, str(tmp_path / "an index"))
        deduplicated_df = drop_repeated_lines(
            documents(spark, rows), batches=1, index=index
        )
        return to_multiset(deduplicated_df.select("doc_id", "text"))

    return deduplicate_batch


def test_persistent_index_deduplicates_later_batches(deliver):
    first_batch = [(1, f"{NOTICE}\nown"), (2, f"{NOTICE}\nown")]
    assert deliver(first_batch) == to_multiset(first_batch)
    assert deliver([(3, f"{NOTICE}\nown")]) == to_multiset([(3, "own")])


def test_reprocessing_a_batch_is_idempotent(deliver):
    first_batch = [(1, NOTICE), (2, NOTICE)]
    assert (
        deliver(first_batch) == deliver(first_batch[::-1]) == to_multiset(first_batch)
    )
    second_batch = [(3, f"{NOTICE}\nown")]
    assert deliver(second_batch) == deliver(second_batch) == to_multiset([(3, "own")])


def test_document_repeated_in_later_batch_counts_once_and_keeps_its_lines(deliver):
    deliver([(1, NOTICE), (2, NOTICE)])
    assert deliver([(1, NOTICE), (5, "new")]) == to_multiset([(1, NOTICE), (5, "new")])
    assert deliver([(2, NOTICE), (3, NOTICE)]) == to_multiset([(2, NOTICE), (3, "")])


def test_runs_are_compacted_and_merged_without_a_shuffle(spark, tmp_path):
    def create_index_entries(batch):
        rows = [(bytes([line]), batch) for line in range(10 * batch, 10 * batch + 20)]
        return create_df(spark, "line_hash binary, owner bigint", rows)

    index = LineIndex(spark, str(tmp_path), fanout=2)
    assert [index.add(create_index_entries(batch)).count() for batch in range(5)] == [
        20,
        10,
        10,
        10,
        10,
    ]
    run_sizes = [[index.read(run).count() for run in level] for level in index.levels]
    assert run_sizes == [[10], [], [50]]
    plan = final_plan(index.unseen(create_index_entries(5)))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        2,
        1,
    )
    assert LineIndex(spark, str(tmp_path)).levels == []
