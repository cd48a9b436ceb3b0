"""End-to-end tests on synthetic groups large enough to trigger skew handling."""

from datetime import date, datetime, timedelta

import pytest

from smeltery.operators.history import VERSIONS_PER_PAGE
from smeltery.operators.pairs import CHUNK_SIZE
from smeltery.queries import layers, matching, reports
from tests.support import to_multiset, run_reference_sql, to_tuples, write_tables

HOT_GROUP_SIZE = CHUNK_SIZE + 50
VERSIONS = 3 * VERSIONS_PER_PAGE
START = datetime(2022, 1, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write tables with a hot customer number, an oversized order and a long product history."""

    def make_sales_line(order: str, product: int, day_offset: int = 0) -> tuple:
        date_key = int(f"{START + timedelta(day_offset):%Y%m%d}")
        return (order, f"P{product}", 1, date_key, date_key, date_key, 5, 1, 5)

    rows_by_table = {
        "crm_cust_info": [
            (n, "KN1", "Ada", "Quill" if n % 2 else "Quil", "S", "F", START)
            for n in range(HOT_GROUP_SIZE)
        ],
        "erp_cust_az12": [("KN1", date(1900, 1, 1), "F")],
        "crm_prd_info": [
            (n, "AA-BB-P0", "Tent", n, "M", START + timedelta(2 * n), None)
            for n in range(VERSIONS)
        ],
        "crm_sales_details": [
            *(make_sales_line("ALL", product) for product in range(HOT_GROUP_SIZE)),
            *(
                make_sales_line(f"ON{n}", product, n - 3)
                for n in range(400)
                for product in (0, n % 300)
            ),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("hot"), rows_by_table)


def test_hot_group_emits_each_pair_once(spark, folder):
    pairs_df = matching.duplicate_customer_pairs(spark, folder)
    summary_df = pairs_df.selectExpr(
        "count(*)", "every(cst_id_a < cst_id_b AND same_number AND similar_person)"
    )
    assert to_tuples(summary_df) == [(HOT_GROUP_SIZE * (HOT_GROUP_SIZE - 1) // 2, True)]


def test_hot_group_resolves_to_one_master_record(spark, folder):
    groups_df = matching.customer_identity_groups(spark, folder)
    assert to_multiset(groups_df) == to_multiset(
        (n, 0, HOT_GROUP_SIZE) for n in range(HOT_GROUP_SIZE)
    )


@pytest.mark.parametrize(
    "query", [reports.products_bought_together, layers.sales_with_product_version]
)
def test_oversized_order_and_long_history_are_not_truncated(spark, folder, query):
    expected = to_multiset(run_reference_sql(folder, query.__name__))
    assert expected and to_multiset(query(spark, folder)) == expected
