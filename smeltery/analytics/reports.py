"""Analytics reports built on the star schema and the cleaned order lines.

All counts are exact. Order lines are always aggregated before any window or dimension join,
so map-side aggregation reduces skewed keys such as a catch-all account or a bestseller.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    month,
    months_between,
    try_divide,
    when,
    year,
)

from smeltery.functions.dates import age_in_years, month_start
from smeltery.functions.logic import default_if_null, total
from smeltery.functions.text import UNKNOWN, normalize_key
from smeltery.operators.history import top_per_key
from smeltery.operators.joins import join_groups
from smeltery.operators.numbering import add_running_totals
from smeltery.operators.rows import drop_null_keys, project, union_all
from smeltery.operators.skew import repartition_by_row_count
from smeltery.operators.summaries import summarize
from smeltery.plans.gold import Star
from smeltery.plans.sales import with_product_version
from smeltery.runtime import snapshot

AMOUNT_BY_LINE = {
    "mountain_amount": "Mountain",
    "road_amount": "Road",
    "touring_amount": "Touring",
    "other_sales_amount": "Other Sales",
    "unknown_amount": UNKNOWN,
}

# Estimated year/category combinations per customer, used to size the cube's partitions.
CELLS_PER_CUSTOMER = 20

_SALES_AGGREGATES = {name: (total, name) for name in ("quantity", "sales_amount")}


def _totals(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def build_customer_report(star: Star, as_of: date) -> DataFrame:
    """Return age, orders, spend and recency per customer, including those with no orders."""
    metric_cols = [
        "line_count",
        "order_count",
        "product_count",
        "quantity",
        "sales_amount",
    ]
    customer_sales = summarize(
        star.sales,
        "customer_key",
        {"order_count": "order_number", "product_count": "product_key"},
        line_count=(total, lit(1)),
        **_SALES_AGGREGATES,
        first_order_date=(F.min, "order_date"),
        last_order_date=(F.max, "order_date"),
    )
    return (
        star.customers.join(customer_sales, "customer_key", "left")
        .fillna(0, metric_cols)
        .select(
            "customer_key",
            "customer_id",
            "country",
            age_in_years("birthdate", lit(as_of)).alias("age"),
            *metric_cols,
            "first_order_date",
            "last_order_date",
            datediff(lit(as_of), "last_order_date").alias("recency_days"),
            try_divide("sales_amount", "order_count").alias("avg_order_value"),
        )
    )


def build_product_report(star: Star) -> DataFrame:
    """Return orders, customers, revenue, rank and cumulative share for each current product.

    Products tied on revenue get the same rank and share, so the running totals are computed
    over distinct amounts.
    """
    product_sales = summarize(
        star.sales,
        "product_key",
        {"order_count": "order_number", "customer_count": "customer_key"},
        **_SALES_AGGREGATES,
    )
    product_dim = star.products.select("product_key", "product_number", "category")
    products = snapshot(
        product_dim.join(product_sales, "product_key", "left").fillna(
            0, product_sales.columns[1:]
        )
    )

    running_totals = add_running_totals(
        products.groupBy("sales_amount").agg(count("*").alias("tied")),
        [],
        -col("sales_amount"),
        products_so_far="tied",
        amount_so_far=col("tied") * col("sales_amount"),
    )
    total_sales = products.agg(F.sum("sales_amount")).scalar()
    return join_groups(products, running_totals, ["sales_amount"], "left").select(
        *products.columns,
        try_divide("sales_amount", "quantity").alias("avg_price"),
        expr("products_so_far - tied + 1 AS sales_rank"),
        try_divide("amount_so_far", total_sales).alias("cumulative_share"),
    )


def summarize_monthly_sales(star: Star) -> DataFrame:
    """Return monthly sales with year-to-date, previous-month and same-month-last-year amounts."""
    sales_with_month = star.sales.withColumn("order_month", month_start("order_date"))
    distinct_counts = {"order_count": "order_number", "customer_count": "customer_key"}
    monthly_sales = summarize(
        drop_null_keys(sales_with_month, ["order_month"]),
        "order_month",
        distinct_counts,
        line_count=(total, lit(1)),
        **_SALES_AGGREGATES,
    ).select("order_month", "line_count", *distinct_counts, *_SALES_AGGREGATES)
    # These windows process only one row per calendar month, regardless of input size.
    month_window = Window.orderBy(year("order_month") * 12 + month("order_month"))
    ytd_window = Window.partitionBy(year("order_month")).orderBy("order_month")
    amount = F.sum("sales_amount")
    return monthly_sales.withColumns(
        {
            "year_to_date_amount": amount.over(ytd_window),
            "previous_month_amount": amount.over(month_window.rangeBetween(-1, -1)),
            "previous_year_amount": amount.over(month_window.rangeBetween(-12, -12)),
        }
    )


def _expand_grouping_sets(df: DataFrame, **columns: str) -> DataFrame:
    """For each ``flag=column``, emit each row twice: as is, and flagged with the column nulled."""
    for flag, name in columns.items():
        df = df.withColumn(flag, explode(lit([False, True])))
        df = df.withColumn(name, when(~col(flag), col(name)))
    return df


def build_sales_cube(star: Star) -> DataFrame:
    """Aggregate lines, customers and sales over all grouping sets of year, country and category.

    ``cube`` with a distinct count would shuffle each customer's rows eight times. Repartitioning
    by customer once lets each be counted within its partition for every year/category grouping
    set. A customer key has one country, so those counts are additive across countries.
    """
    dimensions = ["order_year", "country", "category"]
    grouping_flags = ["all_years", "all_countries", "all_categories"]
    customer_totals = (
        star.sales_with("country", "category")
        .withColumn("order_year", year("order_date"))
        .groupBy("customer_key", *dimensions)
        .agg(count("*").alias("line_count"), *_totals("sales_amount"))
    )
    customer_totals = repartition_by_row_count(
        customer_totals, star.customers.count() * CELLS_PER_CUSTOMER, "customer_key"
    )
    sum_exprs = _totals("line_count", "sales_amount")
    country_totals = (
        _expand_grouping_sets(
            customer_totals, all_years="order_year", all_categories="category"
        )
        .groupBy("customer_key", "all_years", "all_categories", *dimensions)
        .agg(*sum_exprs)
        .groupBy("all_years", "all_categories", *dimensions)
        .agg(*sum_exprs, count("customer_key").alias("customer_count"))
    )
    # Ensure a grand total row exists even when there are no sales.
    grand_total = project(
        country_totals.sparkSession.range(1), **dict.fromkeys(grouping_flags, lit(True))
    )
    cells = union_all(
        [_expand_grouping_sets(country_totals, all_countries="country"), grand_total]
    )
    return cells.groupBy(*grouping_flags, *dimensions).agg(
        *_totals("line_count", "customer_count", "sales_amount")
    )


def rank_top_products(star: Star, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by sales amount for each country and category."""
    lines = star.sales_with("country", "category", "product_number")
    product_sales = (
        drop_null_keys(lines, ["customer_key", "product_key"])
        .groupBy("country", "category", "product_key", "product_number")
        .agg(*_totals("sales_amount"))
    )
    order_by = [desc("sales_amount"), "product_key"]
    return top_per_key(
        product_sales, ["country", "category"], order_by, limit, "sales_rank"
    ).select(
        "country",
        "category",
        "sales_rank",
        "product_key",
        "product_number",
        "sales_amount",
    )


def summarize_spend_by_demographics(star: Star, band_years: int = 10) -> DataFrame:
    """Return spend by gender, marital status and age band at purchase, pivoted by product line."""
    lines = star.sales_with("gender", "marital_status", "birthdate", "product_line")
    age = col("age")
    product_line = default_if_null("product_line", UNKNOWN)
    return (
        drop_null_keys(lines, ["customer_key"])
        .withColumn("age", age_in_years("birthdate", "order_date"))
        .withColumn("age_band", when(age >= 0, age - age % band_years))
        .groupBy("gender", "marital_status", "age_band")
        .agg(
            count_distinct("customer_key").alias("customer_count"),
            *(
                total(when(product_line == label, col("sales_amount"))).alias(name)
                for name, label in AMOUNT_BY_LINE.items()
            ),
        )
    )


def compute_monthly_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return gross margin by month and subcategory id, using the cost as of each order date."""
    valid_sales = drop_null_keys(sales, ["sls_sales", "sls_quantity"])
    lines = drop_null_keys(
        with_product_version(valid_sales, products), ["prd_start_dt"]
    )
    monthly_totals = lines.groupBy(
        month_start("sls_order_dt").alias("order_month"),
        normalize_key("cat_id").alias("category_id"),
    ).agg(
        count("*").alias("line_count"),
        count_if(col("prd_cost") == 0).alias("zero_cost_lines"),
        F.sum("sls_sales").alias("sales_amount"),
        F.sum(col("sls_quantity").cast("bigint") * col("prd_cost")).alias(
            "cost_amount"
        ),
    )
    margin = col("sales_amount") - col("cost_amount")
    return monthly_totals.withColumns(
        {"margin_amount": margin, "margin_rate": try_divide(margin, "sales_amount")}
    )


def summarize_shipping_delays(star: Star) -> DataFrame:
    """Summarize days from order to shipment and lines shipped past due, by country and year.

    Percentiles are exact. They are computed from a histogram of days, whose size is bounded by
    the date range.
    """
    histogram = (
        star.sales_with("country")
        .groupBy(
            "country",
            year("order_date").alias("order_year"),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(col("shipping_date") > col("due_date")).alias("after_due"),
        )
        .filter("days >= 0")
    )
    window = Window.partitionBy("country", "order_year")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("lines").over(window.orderBy("days")),
            "size": F.sum("lines").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("size") * percent, col("days")))

    return cumulative_histogram.groupBy("country", "order_year").agg(
        F.sum("lines").alias("line_count"),
        expr("sum(lines * days) / sum(lines) AS avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.sum("after_due").alias("after_due_lines"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers and retention, with cohorts by month of first purchase."""
    customer_months = project(
        sales, customer="sls_cust_id", month=month_start("sls_order_dt")
    ).distinct()
    cohorts = drop_null_keys(customer_months, ["customer", "month"]).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer"))
    )
    active_counts = cohorts.groupBy(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(count("*").alias("active_customers"))
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )
