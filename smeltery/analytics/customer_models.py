"""Customer segmentation and repeat-purchase models, trained on the cleaned order lines."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    log1p,
    stddev_pop,
)

from smeltery.operators.regression import fit_logistic
from smeltery.operators.rows import project
from smeltery.runtime import snapshot

_RFM_COLUMNS = ("recency_days", "order_days", "sales_amount")

# Log-transformed behaviour features, plus terms that let long inactivity outweigh frequent past
# orders. All are scaled to be near 1.
_BEHAVIOR_COLUMNS = ("recency_days", "tenure_days", "order_days", "recent_order_days")
_FEATURES = (
    *(f"log1p({name}) / 4" for name in _BEHAVIOR_COLUMNS),
    "sqrt(least(recency_days, 10000) / 365)",
    "log1p(recency_days) * log1p(order_days) / 16",
)


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers on recency, frequency and monetary value (RFM). Segment 1 spends the most.

    The metrics are long-tailed, so k-means runs on their standardised logarithms.
    """
    lines = sales.filter("sls_cust_id IS NOT NULL AND sls_sales > 0")
    customers = snapshot(
        lines.filter(F.col("sls_order_dt") <= as_of)
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_order_dt").alias("order_days"),
            F.sum("sls_sales").alias("sales_amount"),
        )
    )
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    moments = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", lit(1))

    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features)
    spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(range(len(spend)), key=spend.__getitem__, reverse=True)
    segment = array_position(lit(clusters_by_spend), F.col("prediction")).cast("int")
    return model.transform(features).select(
        *customers.columns, segment.alias("segment")
    )


def _build_behavior_features(
    order_dates: DataFrame, cutoffs: list[Column], horizon_months: int
) -> DataFrame:
    """Build pre-cutoff features and the ``bought_again`` label for each customer and cutoff."""
    in_horizon = f"day >= cutoff AND day < add_months(cutoff, {horizon_months})"
    return (
        order_dates.withColumn("cutoff", explode(array(*cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            expr("min(day) AS first_order_date"),
            expr("max(day) FILTER (WHERE day < cutoff) AS last_order_date"),
            expr("count_if(day < cutoff) AS order_days"),
            expr(
                "count_if(datediff(cutoff, day) BETWEEN 1 AND 365) AS recent_order_days"
            ),
            expr(f"bool_or({in_horizon}) AS bought_again"),
        )
        .filter("order_days > 0")
        .withColumns(
            {
                "recency_days": datediff("cutoff", "last_order_date"),
                "tenure_days": datediff("cutoff", "first_order_date"),
            }
        )
    )


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each past buyer's ``probability`` of buying within the horizon after ``cutoff``.

    The model trains only on order lines before ``cutoff``, using cutoffs one and two horizons
    earlier. ``bought_again`` is the actual outcome, included for evaluation.
    """
    order_dates = (
        project(sales, customer_id="sls_cust_id", day="sls_order_dt")
        .distinct()
        .dropna()
    )
    cutoffs = [add_months(lit(cutoff), -lag * horizon_months) for lag in range(3)]
    features = snapshot(_build_behavior_features(order_dates, cutoffs, horizon_months))
    probability = fit_logistic(
        features.filter(F.col("cutoff") < cutoff), _FEATURES, "bought_again"
    )
    return features.filter(F.col("cutoff") == cutoff).select(
        "customer_id",
        "last_order_date",
        "bought_again",
        probability.alias("probability"),
    )
