"""Machine learning queries. Predictive models use the most recent data as a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.analytics import baskets, customer_models, product_models
from smeltery.queries import layers
from smeltery.queries.inputs import AS_OF, build_silver, build_star

REPEAT_CUTOFF = date(2024, 7, 1)
HISTORY_START = date(2021, 1, 4)
FORECAST_ORIGIN = date(2024, 9, 30)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return customer_models.segment_customers(
        build_silver(spark, folder).sales, AS_OF.date()
    )


def repeat_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for H2 2024."""
    return customer_models.predict_repeat_purchases(
        build_silver(spark, folder).sales, REPEAT_CUTOFF
    )


def forecast_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual order line counts per category for the last 13 weeks of 2024."""
    star = build_star(spark, folder, number_customers=False)
    return product_models.forecast_demand(star, HISTORY_START, FORECAST_ORIGIN)


def predict_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each current product's line using a model trained on labelled products."""
    return product_models.predict_product_lines(layers.dim_products(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products per customer, excluding previous purchases."""
    return baskets.recommend_products(build_star(spark, folder, number_customers=False))
