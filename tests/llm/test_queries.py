"""Tests for the built-in queries and the pipeline on stored, edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from smeltery.llm import byte_bpe, queries
from smeltery.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLES,
    generate_random_words,
    write_corpus,
)
from tests.support import to_multiset

EXACT_QUERIES = [
    queries.exact_copies,
    queries.near_copies,
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.deduplicated_lines,
]
OTHER_QUERIES = [
    queries.toxic_documents,
    queries.document_token_counts,
    queries.document_languages,
    queries.token_round_trip,
]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "no id")] * 2


def run_queries_in_parallel(spark, folder, selected_queries):
    """Run the queries concurrently and map each to a future of its columns and rows.

    A single query on so few rows would leave most cores idle.
    """

    def run_query(query):
        result_df = query(spark, folder)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.fixture(scope="module")
def on_stored_tables(spark, medium_folder):
    return run_queries_in_parallel(spark, medium_folder, EXACT_QUERIES)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("empty"))
    return run_queries_in_parallel(
        spark, folder, [corpus_pipeline.run, *EXACT_QUERIES, *OTHER_QUERIES]
    )


@pytest.fixture(scope="module")
def on_odd_tables(spark, tmp_path_factory):
    folder = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (doc_id, text, "en" if doc_id else None) for doc_id, text in EDGE_CASE_ROWS
        ],
        labels=[(doc_id, None, doc_id and doc_id % 2) for doc_id, _ in EDGE_CASE_ROWS],
        benchmark=EDGE_CASE_ROWS,
        pages=[(doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS],
    )
    return run_queries_in_parallel(spark, folder, EXACT_QUERIES + OTHER_QUERIES)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(on_stored_tables, medium_folder, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{medium_folder}/{name}.parquet").create_view(name)
    expected = connection.sql(queries.get_reference_sql(query))
    columns, rows = on_stored_tables[query].result()
    assert columns == expected.columns
    assert to_multiset(rows) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("query", [*EXACT_QUERIES, *OTHER_QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(on_empty_tables, query):
    assert on_empty_tables[query].result()[1] == []


@pytest.mark.parametrize("query", EXACT_QUERIES + OTHER_QUERIES)
def test_query_returns_one_result_per_edge_case_row(on_odd_tables, query):
    _, rows = on_odd_tables[query].result()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d, question = (" ".join(generate_random_words(rng, 100)) for _ in range(5))
    notice = "A notice that many pages carry"
    texts = [
        f"{notice}\n{a}",
        f"{b}\n{notice}",
        f"{c}\n{notice}",
        f"{a} more",
        f"{d} {question}",
    ]
    rows = [
        (doc_id, text, "en") for doc_id, text in enumerate([*texts, "404", None, ""])
    ]
    rows += [rows[1], (None, d, None)]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, question)])
    )
    decoded_df = byte_bpe.decode(
        result_df.filter("lossless"), vocabulary_path(queries.BYTE_RANKS)
    )
    expected = [(0, a), (1, b), (2, texts[2]), (None, d)]
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text.encode()) for doc_id, text in expected
    )
