"""Data profiles that compare raw and cleaned values to help validate the cleaning rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from smeltery import schemas
from smeltery.functions.text import normalize_key
from smeltery.operators.joins import lookup
from smeltery.operators.profiles import (
    profile_columns,
    profile_domain,
    profile_formats,
    profile_mapping,
    profile_precedence,
    profile_repairs,
)
from smeltery.operators.rows import filter_in, project, union_all, union_labelled
from smeltery.plans.gold import GENDER_SOURCES, build_customer_members
from smeltery.plans.silver import country_name, rebuild_product_end_dates
from smeltery.sources.tables import Tables

CODED_COLUMNS = {
    schemas.CUSTOMERS: ("cst_gndr", "cst_marital_status"),
    schemas.PRODUCTS: ("prd_line",),
    schemas.DEMOGRAPHICS: ("gen",),
    schemas.CATEGORIES: ("cat", "subcat", "maintenance"),
}
TEXT_KEYS = {
    schemas.CUSTOMERS: ("cst_key",),
    schemas.PRODUCTS: ("prd_key",),
    schemas.SALES: ("sls_ord_num", "sls_prd_key"),
    schemas.DEMOGRAPHICS: ("cid",),
    schemas.LOCATIONS: ("cid",),
    schemas.CATEGORIES: ("id",),
}


def domains(bronze: Tables, silver: Tables) -> DataFrame:
    """Profile the distinct values of bronze codes, silver locations and gold genders."""
    bronze_profiles = (
        profile_domain(bronze[table], columns)
        for table, columns in CODED_COLUMNS.items()
    )
    profiles_by_layer = {
        "bronze": union_all(bronze_profiles),
        "silver": profile_domain(silver.locations, ["cid", "cntry"]),
        "gold": profile_domain(build_customer_members(silver), ["gender"]),
    }
    return union_labelled("layer", profiles_by_layer)


def key_formats(tables: Tables) -> DataFrame:
    """Profile the formats of each string key. A new format may need a new cleaning rule."""
    formats = {
        table: profile_formats(tables[table], columns)
        for table, columns in TEXT_KEYS.items()
    }
    return union_labelled("table_name", formats)


def product_validity(
    raw: DataFrame, product_keys: Sequence[str] | None = None
) -> DataFrame:
    """Compare each version's source and rebuilt end dates, optionally filtered by raw product key."""
    if product_keys is not None:
        raw = filter_in(raw, "prd_key", product_keys)
    rebuilt = rebuild_product_end_dates(raw, "prd_end_dt", end="rebuilt_end_dt")
    return rebuilt.withColumn(
        "agrees", to_date("prd_end_dt").eqNullSafe(col("rebuilt_end_dt"))
    )


def gender_precedence(silver: Tables) -> DataFrame:
    """Profile the observed CRM and ERP gender combinations and the value each resolves to in gold."""
    erp_genders = project(
        silver.demographics, cid=normalize_key("cid"), gen="gen"
    ).distinct()
    joined = lookup(
        silver.customers, "cst_key", erp_genders, "cid", ["gen"], few_matches=True
    )
    return profile_precedence(joined, GENDER_SOURCES, "new_gen")


# Registry of warehouse profiles. Each takes the bronze and silver tables.
PROFILES: dict[str, Callable[[Tables, Tables], DataFrame]] = {
    "columns": lambda bronze, _: profile_columns(
        {name: bronze[name] for name in schemas.BRONZE}
    ),
    "domains": domains,
    "key_formats": lambda bronze, _: key_formats(bronze),
    "product_validity": lambda bronze, _: product_validity(bronze.products),
    "measure_repairs": lambda bronze, _: profile_repairs(
        bronze.sales, *schemas.SALES_MEASURES
    ),
    "country_mapping": lambda bronze, _: profile_mapping(
        bronze.locations, "cntry", country_name()
    ),
    "gender_precedence": lambda _, silver: gender_precedence(silver),
}
