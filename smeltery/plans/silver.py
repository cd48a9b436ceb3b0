"""Bronze-to-silver cleaning rules. Rows are dropped only from the customers table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from smeltery import schemas
from smeltery.functions.dates import nullify_future_date, parse_int_date
from smeltery.functions.logic import default_if_null
from smeltery.functions.measures import repair_amount, repair_price
from smeltery.functions.text import (
    decode,
    normalize_key,
    remove_separator,
    split_key,
    standardize,
    strip_prefix,
)
from smeltery.operators.history import close_validity, latest_per_key
from smeltery.operators.rows import conform, drop_null_keys, add_load_time, trim_columns
from smeltery.schemas import DELIVERED_AT, SALES_DATES, SALES_MEASURES
from smeltery.sources.tables import Tables

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# The prefix and separator that the ERP tables add to the CRM customer number.
DEMOGRAPHICS_PREFIX = "NAS"
LOCATION_SEPARATOR = "-"

# Raw tiebreaker columns for rows with the same date, so results do not depend on input order.
CUSTOMER_FIELDS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_FIELDS = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line")


def get_latest_customer_rows(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest raw row for each non-null customer id and any ``extra_keys``.

    Rows are ordered by creation time, then by delivery time if that column is present.
    """
    order_by = [
        name for name in ("cst_create_date", DELIVERED_AT) if name in raw.columns
    ]
    rows_with_id = drop_null_keys(raw, ["cst_id"])
    return latest_per_key(
        rows_with_id, ["cst_id", *extra_keys], order_by, CUSTOMER_FIELDS
    )


def clean_customer_values(raw: DataFrame) -> DataFrame:
    """Trim names, decode marital status and gender, and cast the creation time to a date."""
    return trim_columns(raw, ["cst_firstname", "cst_lastname"]).withColumns(
        {
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
            "cst_create_date": col("cst_create_date").cast("date"),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by id and clean their values."""
    return clean_customer_values(get_latest_customer_rows(raw))


def rebuild_product_end_dates(
    raw: DataFrame, *extra_tiebreakers: str, end: str = "prd_end_dt"
) -> DataFrame:
    """End each raw version the day before the next starts, since source end dates are unreliable.

    Versions are grouped by the full raw key, so a product in two categories has two histories.
    """
    tiebreakers = [*PRODUCT_FIELDS, *extra_tiebreakers]
    return close_validity(
        raw, [normalize_key("prd_key")], "prd_start_dt", tiebreakers, end
    )


def clean_product_values(raw: DataFrame) -> DataFrame:
    """Split the key into category id and product number, fill null costs and decode the product line."""
    category_id, product_number = split_key("prd_key")
    return raw.select(
        "prd_id",
        category_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        default_if_null("prd_cost", 0).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINES).alias("prd_line"),
        col("prd_start_dt").cast("date"),
        *(
            name
            for name in raw.columns
            if name not in (*PRODUCT_FIELDS, "prd_start_dt")
        ),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean all product versions and rebuild their end dates."""
    return clean_product_values(rebuild_product_end_dates(raw))


def clean_sales(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse integer dates, and repair amount and price from the raw values.

    An invalid date becomes null, or fails the job if ``strict_dates`` is set.
    """
    return raw.withColumns(
        {
            **{name: parse_int_date(name, strict_dates) for name in SALES_DATES},
            "sls_sales": repair_amount(*SALES_MEASURES),
            "sls_price": repair_price(*SALES_MEASURES),
        }
    )


def demographics_id() -> Column:
    """Extract the CRM customer number from a raw demographics id."""
    return strip_prefix("cid", DEMOGRAPHICS_PREFIX)


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Strip the id prefix, nullify birth dates after ``as_of`` and decode the gender."""
    return raw.withColumns(
        {
            "cid": demographics_id(),
            "bdate": nullify_future_date("bdate", as_of),
            "gen": decode("gen", ERP_GENDERS),
        }
    )


def location_id() -> Column:
    """Extract the CRM customer number from a raw location id."""
    return remove_separator("cid", LOCATION_SEPARATOR)


def country_name() -> Column:
    """Return the standardized country name for a raw location row."""
    return standardize("cntry", COUNTRIES)


def clean_locations(raw: DataFrame) -> DataFrame:
    """Remove dashes from the id and standardize the country."""
    return raw.withColumns({"cid": location_id(), "cntry": country_name()})


def build_silver_tables(
    bronze: Tables, load_time: datetime, strict_dates: bool = False
) -> Tables:
    """Lazily build the six silver tables from bronze, conformed to their declared schemas."""
    cleaners = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: lambda raw: clean_sales(raw, strict_dates),
        schemas.DEMOGRAPHICS: lambda raw: clean_demographics(raw, load_time),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: lambda raw: raw,
    }

    def build_table(name: str) -> DataFrame:
        cleaned = cleaners[name](bronze[name])
        return conform(add_load_time(cleaned, load_time), schemas.SILVER[name])

    return Tables(build_table)
