"""Test reports and audits against hand-calculated results for a small synthetic retail dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from smeltery.queries import models, reports
from smeltery.queries.catalog import all_queries
from tests.support import to_multiset, to_tuples, write_tables

ADA = (1, "KN1", "Ada", "Quill", "M", "F", datetime(2023, 6, 1))
SOURCE_ROWS = {
    "crm_cust_info": [
        (1, "KN1", "Ada", "Quill", "S", "F", datetime(2020, 1, 1)),
        ADA,
        ADA,
        (2, "KN2", "Bo", "Reed", "S", "M", datetime(2021, 1, 1)),
        (None, "kn-30", "N" * 51, "N" * 50, None, None, None),
    ],
    "erp_cust_az12": [("NASKN1", date(1993, 2, 1), "F")],
    "erp_loc_a101": [("KN-1", "DE")],
    "erp_px_cat_g1v2": [("SH_DT", "Shelter", "Tents", "No")],
    "crm_prd_info": [
        (1, "SH-DT-P1", "Tent", 4, "M", datetime(2020, 1, 1), None),
        (2, "SH-DT-P1", "Tent", 6, "M", datetime(2024, 1, 1), None),
        (3, "SH-DT-P2", "Peg", None, "R", datetime(2021, 1, 1), None),
    ],
    "crm_prd_delta": [
        (
            datetime(2025, 1, 2),
            3,
            "SH-DT-P2",
            "Peg",
            2,
            "R",
            datetime(2021, 1, 1),
            None,
        ),
        (
            datetime(2025, 1, 2),
            4,
            "SH-DT-P3",
            "Mat",
            1,
            "T",
            datetime(2019, 1, 1),
            None,
        ),
    ],
    "crm_sales_details": [
        ("A", "P1", 1, 20230110, 20230112, 20230120, 20, 2, 10),
        ("A", "P2", 1, 20230110, 20230116, 20230115, None, 1, 5),
        ("B", "P1", 1, 20240105, 20240106, 20240110, 10, 1, 10),
        ("C", "P2", 2, 20230201, 20230201, 20230210, 15, 3, 5),
        ("D", "PX", 9, 0, None, None, 7, 1, 7),
    ],
}
JAN_23 = date(2023, 1, 1)
FEB_23 = date(2023, 2, 1)
JAN_24 = date(2024, 1, 1)

# Maps each query name to a SELECT fragment applied to its result and the expected rows.
WORKED_EXAMPLES = {
    "report_customers": (
        "* FROM {rows}",
        [
            (
                1,
                1,
                "Germany",
                31,
                3,
                2,
                2,
                4,
                35,
                date(2023, 1, 10),
                date(2024, 1, 5),
                362,
                17.5,
            ),
            (2, 2, None, None, 1, 1, 1, 3, 15, FEB_23, FEB_23, 700, 15.0),
        ],
    ),
    "report_products": (
        "* FROM {rows}",
        [
            (1, "P2", "Shelter", 2, 2, 4, 20, 5.0, 2, 1.0),
            (2, "P1", "Shelter", 2, 1, 3, 30, 10.0, 1, 0.6),
        ],
    ),
    "report_sales_monthly": (
        "* FROM {rows}",
        [
            (JAN_23, 2, 1, 1, 3, 25, 25, None, None),
            (FEB_23, 1, 1, 1, 3, 15, 40, 25, None),
            (JAN_24, 1, 1, 1, 1, 10, 10, None, 25),
        ],
    ),
    "report_sales_cube": (
        "* FROM {rows} WHERE all_years AND all_categories",
        [
            (True, False, True, None, "Germany", None, 3, 1, 35),
            (True, False, True, None, None, None, 2, 1, 22),
            (True, True, True, None, None, None, 5, 2, 57),
        ],
    ),
    "top_products_by_country": (
        "* FROM {rows}",
        [
            ("Germany", "Shelter", 1, 2, "P1", 30),
            ("Germany", "Shelter", 2, 1, "P2", 5),
            (None, "Shelter", 1, 1, "P2", 15),
        ],
    ),
    "report_demographics": (
        "* FROM {rows}",
        [
            ("Female", "Married", 20, 1, 20, 5, 0, 0, 0),
            ("Female", "Married", 30, 1, 10, 0, 0, 0, 0),
            ("Male", "Single", None, 1, 0, 15, 0, 0, 0),
        ],
    ),
    "report_margin": (
        "* FROM {rows}",
        [
            (JAN_23, "SH_DT", 2, 1, 25, 8, 17, 0.68),
            (FEB_23, "SH_DT", 1, 1, 15, 0, 15, 1.0),
            (JAN_24, "SH_DT", 1, 0, 10, 6, 4, 0.4),
        ],
    ),
    "report_shipping": (
        "* FROM {rows}",
        [
            ("Germany", 2023, 2, 4.0, 2, 6, 1),
            ("Germany", 2024, 1, 1.0, 1, 1, 0),
            (None, 2023, 1, 0.0, 0, 0, 0),
        ],
    ),
    "cohort_retention": (
        "* FROM {rows}",
        [(JAN_23, 0, 1, 1, 1.0), (JAN_23, 12, 1, 1, 1.0), (FEB_23, 0, 1, 1, 1.0)],
    ),
    "audit_dropped_customers": (
        "cst_marital_status, reason, kept_create_date FROM {rows}",
        [("S", "older", ADA[-1]), ("M", "repeat", ADA[-1]), (None, "null_id", None)],
    ),
    "reconcile_layers": (
        "* FROM {rows}",
        [
            (JAN_23, 2, 20, 25, 1, 2, 25, 0),
            (FEB_23, 1, 15, 15, 0, 1, 15, 0),
            (JAN_24, 1, 10, 10, 0, 1, 10, 0),
            (None, 1, 7, 7, 0, 1, 7, 7),
        ],
    ),
    "quarantine_sales": (
        "sls_ord_num, sls_sales, reasons FROM {rows}",
        [("A", 5, "date_order"), ("D", 7, "date_missing,product,customer")],
    ),
    "conform_customers": (
        "cst_id, too_long_columns FROM {rows}",
        [(1, None), (1, None), (1, None), (2, None), (None, "cst_firstname")],
    ),
    "diff_product_loads": (
        "* FROM {rows}",
        [
            ("P3", "added", None, None, 1),
            ("P2", "changed", "cost", 1, 2),
            ("P1", "renumbered", None, 2, 3),
        ],
    ),
    "silver_check_findings": (
        "check_name, row_key, row_text FROM {rows}",
        [("sales_date_order", "A", "A|P2|1|2023-01-10|2023-01-16|2023-01-15|5|1|5")],
    ),
    "check_certain_orphan_sales": (
        "missing, sls_ord_num FROM {rows}",
        [("product", "D"), ("customer", "D")],
    ),
    "check_erp_coverage": (
        "* FROM {rows}",
        [("erp_cust_az12", 2, "KN2"), ("erp_loc_a101", 2, "KN2")],
    ),
    "profile_key_formats": (
        "key_format, row_count FROM {rows} WHERE column_name = 'cst_key'",
        [("AA9", 4), ("aa-99", 1)],
    ),
    "sales_with_customer_version": (
        "sls_sales, version_no, cst_marital_status FROM {rows}",
        [
            (20, 1, "Single"),
            (5, 1, "Single"),
            (10, 2, "Married"),
            (15, 1, "Single"),
            (7, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""
    folder = write_tables(tmp_path_factory.mktemp("shop"), SOURCE_ROWS)

    def run_query(name: str):
        df = all_queries()[name](spark, folder)
        return spark.sql(f"SELECT {WORKED_EXAMPLES[name][0]}", rows=df).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in WORKED_EXAMPLES}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_worked_example(results, name):
    assert to_multiset(results[name].result()) == to_multiset(WORKED_EXAMPLES[name][1])


def test_weak_association_rule_outranks_lower_scoring_bestseller(spark, tmp_path):
    """Of 490 orders, 30 contain X (3 with Y), 35 contain Z, and the rest each have a unique product."""
    baskets = (
        [["X"]] * 27 + [["X", "Y"]] * 3 + [["Z"]] * 35 + [[f"P{n}"] for n in range(425)]
    )
    products = sorted({product for basket in baskets for product in basket})
    source_rows = {
        "crm_cust_info": [ADA],
        "crm_prd_info": [
            (1, f"SH-DT-{product}", "", 1, "M", None, None) for product in products
        ],
        "crm_sales_details": [
            (f"ON{order}", product, None if order else 1, None, None, None, 1, 1, 1)
            for order, basket in enumerate(baskets)
            for product in basket
        ],
    }
    folder = write_tables(tmp_path, source_rows)
    pairs = reports.products_bought_together(spark, folder)
    assert to_multiset(pairs) == to_multiset([("X", "Y", 3, 30, 3, 490 / 30)])
    top_recommendations = (
        models.recommend_products(spark, folder).filter("rank <= 2").orderBy("rank")
    )
    assert to_tuples(top_recommendations) == [
        (1, 1, "Y", 3 / 40, "X"),
        (1, 2, "Z", 35 / 500, None),
    ]
