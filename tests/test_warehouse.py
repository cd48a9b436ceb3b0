"""Test end-to-end loads from extract files to the published star schema, using synthetic data."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from smeltery import schemas
from smeltery.plans import sales
from smeltery.plans.gold import Star
from smeltery.plans.silver import build_silver_tables
from smeltery.quality import audits, profiles
from smeltery.queries import loads
from smeltery.queries.inputs import AS_OF, build_silver, build_star
from smeltery.sources.tables import read_sources
from tests.support import (
    to_multiset,
    bronze_tables,
    run_reference_sql,
    to_tuples,
    write_tables,
)

CLEAN_FILES = {
    "crm/cust_info.csv": [
        "1,KN1,Ada,Quill,S,F,2020-01-01",
        "2,KN2,Bo,Reed,M,,2020-01-02 10:00:00",
    ],
    "crm/prd_info.csv": [
        "1,SH-DT-P1,Tent,10,M,2019-01-01,",
        "2,SH-DT-P1,Tent,12,M,2021-01-01,",
    ],
    "crm/sales_details.csv": ["ON1,P1,2,20220101,20220102,20220110,50,2,25"],
    "erp/CUST_AZ12.csv": ["NASKN2,1980-05-05,Male"],
    "erp/LOC_A101.csv": ["KN-2,DE"],
    "erp/PX_CAT_G1V2.csv": ["SH_DT,Shelter,Dome Tents,No"],
}


@pytest.fixture
def source(tmp_path) -> str:
    for name, lines in CLEAN_FILES.items():
        path = tmp_path / "source" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(["header", *lines]).encode())
    return str(tmp_path / "source")


def test_refresh_matches_reference_sql_on_accepted_records(
    spark, awkward_folder, tmp_path
):
    converters = {
        schemas.TEXT: str,
        schemas.INT: int,
        schemas.BIGINT: int,
        schemas.DATE: date.fromisoformat,
        schemas.TIMESTAMP: datetime.fromisoformat,
    }
    bronze = {name: [] for name in schemas.BRONZE}
    accepted_sql = "SELECT source_table, fields FROM result WHERE reason IS NULL"
    for name, raw_values in to_tuples(
        run_reference_sql(awkward_folder, "judged_lines", accepted_sql)
    ):
        value_field_pairs = zip(raw_values, schemas.BRONZE[name], strict=True)
        bronze[name].append(
            [
                value and converters[field.dataType](value)
                for value, field in value_field_pairs
            ]
        )

    actual = loads.refresh_warehouse(spark, awkward_folder)
    expected = run_reference_sql(write_tables(tmp_path, bronze), "star_lines").select(
        actual.columns
    )
    assert expected.num_rows > 100
    assert to_multiset(actual) == to_multiset(expected)


def test_product_in_two_categories_duplicates_sales_rows(spark):
    start = datetime(2020, 1, 1)
    bronze = bronze_tables(
        spark,
        crm_prd_info=[
            (1, key, "", 1, "M", start, None) for key in ("AA-AA-X", "BB-BB-X")
        ],
        crm_sales_details=[("ON1", "x ", 9, 20220101, None, None, 5, 1, 5)],
    )
    star = Star.build(build_silver_tables(bronze, AS_OF))
    assert to_multiset(star.sales.select("product_key", "customer_key")) == to_multiset(
        [(1, None), (2, None)]
    )


def test_trusted_and_quarantined_sales_reconcile_with_silver(
    spark, store, awkward_folder
):
    silver = build_silver(spark, awkward_folder)
    for _ in range(2):
        quarantined = audits.quarantine_sales(store, silver).drop("reasons")
    trusted = to_multiset(store.read(audits.TRUSTED_SALES))
    assert trusted and trusted + to_multiset(quarantined) == to_multiset(
        silver.sales.drop(schemas.LOAD_TIME)
    )


def test_country_mart_is_partitioned_by_country_and_year(spark, store, awkward_folder):
    star = build_star(spark, awkward_folder)
    sales.publish_country_mart(store, star, ["Germany"])
    mart = sales.publish_country_mart(store, star, ["NORWAY"])
    partitions = {Path(name).parts[-3:-1] for name in mart.inputFiles()}
    assert {country for country, _ in partitions} == {"country=NORWAY"}
    assert len(partitions) == mart.select("order_year").distinct().count()


def test_validity_profile_filters_by_product_key(spark, awkward_folder):
    actual = profiles.product_validity(
        read_sources(spark, awkward_folder).products, ["cc-dd-p-1"]
    )
    filter_sql = "SELECT * FROM result WHERE upper(rtrim(prd_key)) = 'CC-DD-P-1'"
    expected = to_multiset(
        run_reference_sql(awkward_folder, "profile_product_validity", filter_sql)
    )
    assert expected and to_multiset(actual) == expected
