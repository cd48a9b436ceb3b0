"""Every exact query against its independent SQL statement, run by DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from smeltery.queries import quality
from smeltery.queries.catalog import all_queries, sql_names
from tests.support import to_multiset, run_reference_sql, to_tuples

QUERIES = all_queries()

# The statement for each query. Those of the load reports leave out the column of timings.
STATEMENTS = {
    "load_bronze": "bronze_load_counts",
    "load_silver": "silver_load_counts",
    "recommend_products": "exhaustive_recommendations",
}
STATEMENTS |= {name: name for name in QUERIES if name in sql_names()}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries side by side, since each alone would leave most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]

    def run(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, folder): pool.submit(run, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder", "empty_folder"])
def test_query_matches_its_sql(request, results, folder, name):
    found = results[name, folder].result()
    if "load_seconds" in found.column_names:
        assert min(found["load_seconds"].to_pylist()) > 0
        found = found.drop("load_seconds")
    wanted = run_reference_sql(request.getfixturevalue(folder), STATEMENTS[name])
    assert found.column_names == wanted.column_names
    assert found.schema.types == wanted.schema.types
    assert to_multiset(found) == to_multiset(wanted)


def test_awkward_tables_give_every_statement_something_to_find(awkward_folder):
    rows = {
        name: run_reference_sql(awkward_folder, name).num_rows
        for name in STATEMENTS.values()
    }
    assert [name for name in rows if rows[name] == 0] == []


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (
            quality.check_sales_measures,
            ["layer", "sls_sales", "sls_quantity", "sls_price"],
        ),
        (quality.profile_measure_repairs, ["sls_sales", "sls_quantity", "sls_price"]),
        (quality.profile_gender_precedence, ["cst_gndr", "gen"]),
    ],
)
def test_sorted_results_come_in_order(spark, awkward_folder, query, order):
    found = query(spark, awkward_folder).toArrow().select(order)
    assert to_tuples(found) == to_tuples(
        run_reference_sql(awkward_folder, query.__name__).select(order)
    )
