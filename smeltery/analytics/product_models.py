"""Product models: weekly demand forecasting per category and product line classification."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_union,
    col,
    collect_set,
    concat,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    pmod,
    sequence,
    split,
    try_divide,
    when,
)

from smeltery.functions.logic import default_if_null, total
from smeltery.functions.text import UNKNOWN, normalize_key
from smeltery.operators.rows import drop_null_keys
from smeltery.plans.gold import Star

WEEKS_PER_YEAR = 52

# Weekly order lines at which a category's seasonality and the global one are weighted equally.
SEASON_PRIOR_LINES = 200

NUM_HASH_FEATURES = 1 << 14


def forecast_demand(
    star: Star, history_start: date, origin: date, weeks: int = 13
) -> DataFrame:
    """Forecast each category's order lines in the ``weeks`` weeks from ``origin``, a Monday.

    The forecast is the mean of the last ``weeks`` weeks times a seasonal index: the ratio of the
    target week to that baseline window in earlier years. The index is smoothed over three weeks
    and, for small categories, shrunk toward the global index. ``actual_lines`` is for evaluation.
    """
    if not 0 < weeks < WEEKS_PER_YEAR // 2:
        raise ValueError("A forecast must reach less than half a year ahead.")
    history_weeks = (origin - history_start).days // 7
    years = max((history_weeks - weeks) // WEEKS_PER_YEAR, 0)

    week, weeks_ahead = col("week"), col("ahead")
    weekly_counts = (
        drop_null_keys(star.sales_with("category"), ["category"])
        .groupBy(
            "category", floor(datediff("order_date", lit(origin)) / 7).alias("week")
        )
        .agg(count("*").alias("lines"))
        .filter(week.between(-history_weeks, weeks - 1))
    )

    def sum_lines_where(condition: Column) -> Column:
        return total(when(condition, col("lines")))

    # Offset in weeks from the anniversary of the origin, for complete years only.
    seasonal_offset = when(
        week.between(-years * WEEKS_PER_YEAR - weeks, -weeks - 1),
        pmod(week + weeks, lit(WEEKS_PER_YEAR)) - weeks,
    )
    forecast_inputs = (
        weekly_counts.withColumn("ahead", explode(sequence(lit(0), lit(weeks - 1))))
        .groupBy("category", "ahead")
        .agg(
            sum_lines_where(week < 0).alias("history_lines"),
            sum_lines_where(week == weeks_ahead).alias("actual_lines"),
            sum_lines_where(week.between(-weeks, -1)).alias("recent"),
            sum_lines_where(seasonal_offset < 0).alias("then_recent"),
            sum_lines_where(F.abs(seasonal_offset - weeks_ahead) <= 1).alias(
                "then_ahead"
            ),
        )
        .filter("history_lines > 0")
    )

    week_window = Window.partitionBy("ahead")
    global_index = try_divide(
        F.sum("then_ahead").over(week_window) / 3,
        F.sum("then_recent").over(week_window) / weeks,
    )
    seasonal_index = (
        col("then_ahead") / 3 + default_if_null(global_index, 1.0) * SEASON_PRIOR_LINES
    ) / (col("then_recent") / weeks + SEASON_PRIOR_LINES)
    level = col("recent") / max(min(weeks, history_weeks), 1)
    return forecast_inputs.select(
        "category",
        date_add(lit(origin), weeks_ahead * 7).alias("week_start"),
        "actual_lines",
        (level * seasonal_index).alias("forecast_lines"),
    )


def _build_product_tokens() -> Column:
    """Tokenize the product name and add category, subcategory and log2 cost bucket tokens."""
    words = split(lower(default_if_null("product_name", "")), r"[^\p{L}\p{N}]+")
    attrs = {
        "category": normalize_key("category"),
        "subcategory": normalize_key("category_id"),
        "cost": floor(log2("cost")).cast("string"),
    }
    attr_tokens = array(
        *(concat(lit(f"{name}="), value) for name, value in attrs.items())
    )
    return array_remove(array_compact(array_union(words, attr_tokens)), "")


def predict_product_lines(products: DataFrame, test_every: int = 5) -> DataFrame:
    """Predict the product line of every product dimension row, using naive Bayes on its tokens.

    Labelled products whose key is divisible by ``test_every`` are held out as ``test`` rows, so
    that prediction accuracy can be measured.
    """
    data_role = (
        when(col("product_line") == UNKNOWN, "unknown")
        .when(col("product_key") % test_every == 0, "test")
        .otherwise("train")
    )
    df = products.select(
        "product_key",
        "product_line",
        data_role.alias("data_role"),
        _build_product_tokens().alias("tokens"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    df = hashing_tf.transform(df)
    train_df = df.filter("data_role = 'train'")
    # Safe to collect: cleaning leaves only the few predefined product lines.
    classes = sorted(train_df.agg(collect_set("product_line")).first()[0])

    if len(classes) < 2:
        predicted = lit(classes[0] if classes else None).cast("string")
    else:
        label = array_position(lit(classes), col("product_line")) - 1
        df = NaiveBayes().fit(train_df.withColumn("label", label)).transform(df)
        predicted = get(lit(classes), col("prediction").cast("int"))
    return df.select(
        "product_key", "product_line", "data_role", predicted.alias("predicted_line")
    )
