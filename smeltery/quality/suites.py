"""Run a layer's checks as one job, with one result row per check. Failed checks do not abort it."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from smeltery import schemas
from smeltery.functions.dates import implausible_date_number, is_out_of_order
from smeltery.functions.logic import any_of, total
from smeltery.functions.measures import inconsistent_measures, is_null_or_negative
from smeltery.functions.text import is_padded
from smeltery.operators.checks import (
    check_references,
    check_whitespace,
    count_by,
    count_violations,
)
from smeltery.operators.joins import business_key, flag_unmatched, semi_join_groups
from smeltery.operators.rows import explode_violations, union_all, union_labelled
from smeltery.plans.gold import Star
from smeltery.quality import checks
from smeltery.schemas import LOAD_TIME, SALES_DATES, SALES_MEASURES
from smeltery.sources.tables import Tables
from smeltery.sources.warehouse import Warehouse

# Checks on the raw tables. Each takes bronze, silver and the run timestamp.
SOURCE_CHECKS: dict[str, Callable[[Tables, Tables, datetime], DataFrame]] = {
    "check_primary_keys": lambda bronze, *_: checks.primary_keys(bronze),
    "check_whitespace": lambda bronze, *_: checks.whitespace(bronze),
    "check_product_cost": lambda bronze, *_: checks.product_cost(bronze),
    "check_product_date_order": lambda bronze, *_: checks.product_date_order(bronze),
    "check_integer_dates": lambda bronze, *_: checks.integer_dates(bronze),
    "check_sales_date_order": lambda bronze, *_: checks.sales_date_order(bronze),
    "check_sales_measures": lambda bronze, *_: checks.sales_measures(bronze),
    "check_birthdate_range": lambda bronze, _, as_of: checks.birthdate_range(
        bronze, as_of
    ),
    "check_sales_references": lambda bronze, silver, _: checks.sales_references(
        bronze, silver
    ),
    "check_key_alignment": lambda bronze, silver, _: checks.key_alignment(
        bronze, silver
    ),
}

STAR_CHECKS: dict[str, Callable[[Star], DataFrame]] = {
    "check_join_fanout": lambda star: checks.join_fanout(star.customers, star.products),
    "check_fact_keys": checks.fact_keys,
}

ALL_SILVER_CHECKS = "silver"

# Names of the primary key checks (non-null and unique), by silver table.
_ID_CHECKS = {schemas.CUSTOMERS: "customer_id", schemas.PRODUCTS: "product_id"}


def run_check(warehouse: Warehouse, check_name: str, as_of: datetime) -> DataFrame:
    """Run one check from any layer against the stored tables and return its violations."""
    if check_name in STAR_CHECKS:
        return STAR_CHECKS[check_name](Star.read(warehouse.gold))
    bronze = Tables(warehouse.bronze.read)
    silver = Tables(warehouse.silver.read)
    if check_name == ALL_SILVER_CHECKS:
        return find_silver_violations(silver, as_of)
    if check_name in SOURCE_CHECKS:
        return SOURCE_CHECKS[check_name](bronze, silver, as_of)
    silver_checks = [
        *_ID_CHECKS.values(),
        *(n for conditions in _silver_row_checks(as_of).values() for n in conditions),
    ]
    if check_name not in silver_checks:
        available_checks = ", ".join([*SOURCE_CHECKS, *silver_checks, *STAR_CHECKS])
        raise LookupError(
            f"No check is called {check_name}. There are: {available_checks}"
        )
    return find_silver_violations(silver, as_of).filter(col("check_name") == check_name)


def _with_passed_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("passed", col("violations") == 0)


def _count_line_violations(sales: DataFrame) -> DataFrame:
    """Count violations of the row-level sales checks in a single scan.

    Inconsistent measures count once per distinct combination, so rows are grouped by that
    combination and the other violation counts are summed across the groups.
    """

    def count_matches(conditions: Iterable[Column]) -> Column:
        return sum(count_if(condition) for condition in conditions)

    row_checks = {
        "check_whitespace": map(is_padded, checks.TRIMMED_COLUMNS[schemas.SALES]),
        "check_integer_dates": map(implausible_date_number, SALES_DATES),
        "check_sales_date_order": [is_out_of_order(SALES_DATES)],
    }
    invalid_measures = when(
        inconsistent_measures(*SALES_MEASURES), struct(*SALES_MEASURES)
    )
    grouped = sales.groupBy(invalid_measures.alias("measures"))
    counts = grouped.agg(
        *(
            count_matches(conditions).alias(name)
            for name, conditions in row_checks.items()
        )
    ).agg(
        count("measures").alias("check_sales_measures"),
        *(total(n).alias(n) for n in row_checks),
    )
    return counts.unpivot([], None, "check_name", "violations")


def run_source_suite(bronze: Tables, silver: Tables, as_of: datetime) -> DataFrame:
    """Count the violations of each check on the raw tables.

    Sales are scanned once for the row-level checks and once per foreign key. Rows are
    pre-aggregated by key before each lookup to avoid shuffling individual order lines.
    """

    def summarize_check(
        name: str, violations: DataFrame, weight: str = "1"
    ) -> DataFrame:
        return violations.selectExpr(
            f"'{name}' AS check_name", f"ifnull(sum({weight}), 0) AS violations"
        )

    non_sales_checks = (
        "check_primary_keys",
        "check_product_cost",
        "check_product_date_order",
        "check_birthdate_range",
        "check_key_alignment",
    )
    counts = [
        summarize_check(name, SOURCE_CHECKS[name](bronze, silver, as_of))
        for name in non_sales_checks
    ]
    counts.append(_count_line_violations(bronze.sales))
    text_columns = {
        name: columns
        for name, columns in checks.TRIMMED_COLUMNS.items()
        if name != schemas.SALES
    }
    untrimmed = union_all(
        check_whitespace(bronze[name], columns)
        for name, columns in text_columns.items()
    )
    orphans = union_all(
        check_references(link._replace(child=count_by(link.child, [link.child_key])))
        for link in checks.sales_links(bronze, silver).values()
    )
    counts.append(summarize_check("check_whitespace", untrimmed))
    counts.append(summarize_check("check_sales_references", orphans, "row_count"))
    by_check = union_all(counts).groupBy("check_name")
    return _with_passed_flag(by_check.agg(total("violations").alias("violations")))


def _silver_row_checks(as_of: datetime) -> dict[str, dict[str, Column]]:
    """Return the row-level violation conditions for silver, keyed by table and check name."""

    def has_untrimmed_text(table: str) -> Column:
        return any_of(map(is_padded, checks.TRIMMED_COLUMNS[table]))

    return {
        schemas.CUSTOMERS: {"first_name_spaces": has_untrimmed_text(schemas.CUSTOMERS)},
        schemas.PRODUCTS: {
            "product_name_spaces": has_untrimmed_text(schemas.PRODUCTS),
            "product_cost": is_null_or_negative("prd_cost"),
            "product_date_order": is_out_of_order(checks.PRODUCT_DATES),
        },
        schemas.SALES: {
            "order_number_spaces": has_untrimmed_text(schemas.SALES),
            "sales_date_order": is_out_of_order(SALES_DATES),
            "sales_measures": inconsistent_measures(*SALES_MEASURES),
        },
        schemas.DEMOGRAPHICS: {
            "birthdate_range": ~col("bdate").between(
                checks.EARLIEST_BIRTHDATE, as_of.date()
            )
        },
        schemas.CATEGORIES: {"category_spaces": has_untrimmed_text(schemas.CATEGORIES)},
    }


def _count_rows_by_id(silver: Tables, table: str) -> DataFrame:
    key = checks.PRIMARY_KEYS[table]
    is_invalid = isnull(key) | (col("row_count") > 1)
    return count_by(silver[table], [key]).withColumn("faulty", is_invalid)


def run_silver_suite(silver: Tables, as_of: datetime) -> DataFrame:
    """Count the rows that are still invalid after cleaning, with one scan per table and per key."""
    id_counts = [
        count_violations(
            _count_rows_by_id(silver, table), {name: col("faulty")}, weight="row_count"
        )
        for table, name in _ID_CHECKS.items()
    ]
    row_counts = [
        count_violations(silver[table], conditions)
        for table, conditions in _silver_row_checks(as_of).items()
    ]
    return _with_passed_flag(union_all(id_counts + row_counts))


def find_silver_violations(silver: Tables, as_of: datetime) -> DataFrame:
    """Return the rows counted by :func:`run_silver_suite`, once per failed check.

    ``row_key`` holds the row's first column and ``row_text`` all its values, delimited by ``|``.
    """

    def format_violations(table: str, violations: DataFrame) -> DataFrame:
        columns = [name for name in schemas.SILVER[table].names if name != LOAD_TIME]
        values_sql = ", ".join(f"ifnull(string({name}), 'NULL')" for name in columns)
        return violations.selectExpr(
            "check_name",
            f"'{table}' AS table_name",
            f"string({columns[0]}) AS row_key",
            f"concat_ws('|', {values_sql}) AS row_text",
        )

    def find_id_violations(table: str) -> DataFrame:
        invalid_ids = _count_rows_by_id(silver, table).filter("faulty")
        invalid_rows = semi_join_groups(
            silver[table], invalid_ids, [checks.PRIMARY_KEYS[table]]
        )
        return format_violations(
            table, invalid_rows.withColumn("check_name", lit(_ID_CHECKS[table]))
        )

    row_violations = [
        format_violations(
            table, explode_violations(silver[table], "check_name", conditions)
        )
        for table, conditions in _silver_row_checks(as_of).items()
    ]
    return union_all([*map(find_id_violations, _ID_CHECKS), *row_violations])


def run_gold_suite(star: Star) -> DataFrame:
    """Count duplicate business keys in the dimensions, and orphaned fact rows."""

    def count_duplicate_keys(dimension: DataFrame, key: str) -> DataFrame:
        return count_by(dimension, [business_key(dimension, key)]).agg(
            total("row_count").alias("rows_checked"),
            count_if(col("row_count") > 1).alias("violations"),
        )

    fanout_counts = {
        "customer_fanout": count_duplicate_keys(star.customers, "customer_id"),
        "product_fanout": count_duplicate_keys(star.products, "product_number"),
    }
    return _with_passed_flag(
        union_all(
            [union_labelled("check_name", fanout_counts), *_count_orphan_facts(star)]
        )
    )


def _count_orphan_facts(star: Star) -> list[DataFrame]:
    """Count fact rows with unmatched foreign keys, without rejoining the full fact table."""
    dimensions = {"customer_key": star.customers, "product_key": star.products}
    if star.just_built:
        return [
            count_violations(
                star.sales, {f"fact_{key}": isnull(key) for key in dimensions}
            )
        ]
    flagged_counts = {
        key: flag_unmatched(count_by(star.sales, [key]), key, dimension, key, "lost")
        for key, dimension in dimensions.items()
    }
    return [
        count_violations(df, {f"fact_{key}": col("lost")}, "row_count")
        for key, df in flagged_counts.items()
    ]
