"""Evaluate models against simple baselines on held-out data and check for data leakage."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    overlay,
    pmod,
    rtrim,
    upper,
    when,
    xxhash64,
)

from smeltery import schemas
from smeltery.analytics import baskets, customer_models, linking, product_models
from smeltery.plans.gold import Star
from smeltery.plans.silver import build_silver_tables
from smeltery.queries import models
from smeltery.queries.inputs import AS_OF, build_silver, build_star
from smeltery.sources.tables import Tables, read_sources
from tests.support import to_multiset, bronze_tables, run_reference_sql, to_tuples


@pytest.fixture(scope="module")
def star(spark, medium_folder) -> Star:
    return build_star(spark, medium_folder)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_segments_have_low_within_cluster_variance(spark, medium_folder):
    segments_df = models.customer_segments(spark, medium_folder)
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        run_reference_sql(medium_folder, "customer_measures")
    )

    pdf = segments_df.toPandas().sort_values(
        ["sales_amount", "customer_id"], ignore_index=True
    )
    log_features = np.log1p(pdf[["recency_days", "order_days", "sales_amount"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(pdf.segment).mean()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.sales_amount.is_monotonic_decreasing
    assert (nearest_centroid + 1 == pdf.segment).mean() >= 0.95
    assert compute_inertia(pdf.segment) <= 0.8 * compute_inertia(
        pdf.index * 5 // len(pdf)
    )


def test_repeat_purchase_scores_meet_auc_and_calibration_without_leakage(
    spark, medium_folder
):
    pdf = (
        models.repeat_purchase_scores(spark, medium_folder)
        .toPandas()
        .set_index("customer_id")
    )
    recency_auc = area_under_curve(
        pd.to_datetime(pdf.last_order_date), pdf.bought_again
    )
    assert pdf.probability.between(0, 1).all()
    assert area_under_curve(pdf.probability, pdf.bought_again) >= recency_auc - 0.03
    assert abs(pdf.probability.mean() - pdf.bought_again.mean()) <= 0.1

    outcomes = pdf.drop(columns="probability").itertuples()
    assert to_multiset(outcomes) == to_multiset(
        run_reference_sql(medium_folder, "repeat_purchase_outcomes")
    )

    sales_df = build_silver(spark, medium_folder).sales
    history_df = sales_df.filter(col("sls_order_dt") < models.REPEAT_CUTOFF)
    leakage_free_pdf = customer_models.predict_repeat_purchases(
        history_df, models.REPEAT_CUTOFF
    ).toPandas()
    assert (
        leakage_free_pdf.set_index("customer_id").probability.to_dict()
        == pdf.probability.to_dict()
    )


def test_forecast_beats_recent_mean_without_leakage(star, medium_folder):
    period = (models.HISTORY_START, models.FORECAST_ORIGIN)
    forecast_df = product_models.forecast_demand(star, *period)
    expected = run_reference_sql(medium_folder, "weekly_category_lines")
    assert to_multiset(forecast_df.drop("forecast_lines")) == to_multiset(
        expected.drop("recent_mean")
    )

    pdf = forecast_df.toPandas().merge(expected.to_pandas())
    assert pdf.actual_lines.sum() >= 1000
    total_abs_error = (pdf.forecast_lines - pdf.actual_lines).abs().sum()
    assert total_abs_error <= 0.8 * (pdf.recent_mean - pdf.actual_lines).abs().sum()

    history_star = Star(
        star.customers, star.products, star.lines.filter(col("order_date") < period[1])
    )
    leakage_free_df = product_models.forecast_demand(history_star, *period)
    assert to_multiset(leakage_free_df.drop("actual_lines")) == to_multiset(
        forecast_df.drop("actual_lines")
    )


def test_product_line_predictions_beat_majority_class_without_leakage(star):
    predictions_df = product_models.predict_product_lines(star.products)
    pdf = predictions_df.toPandas()
    majority_class = pdf[pdf.data_role == "train"].product_line.mode()[0]
    held_out = pdf[pdf.data_role == "test"]
    assert len(held_out) >= 100 and pdf.predicted_line.notna().all()
    accuracy = (held_out.predicted_line == held_out.product_line).mean()
    assert accuracy >= (held_out.product_line == majority_class).mean() + 0.2

    masked_label = expr("IF(product_key % 5 = 0, 'Road', product_line)")
    leakage_free_df = product_models.predict_product_lines(
        star.products.withColumn("product_line", masked_label)
    )
    columns = ["product_key", "predicted_line"]
    assert to_multiset(leakage_free_df.select(columns)) == to_multiset(
        predictions_df.select(columns)
    )


def test_recommendations_beat_bestsellers_on_held_out_purchases(star):
    normalized_product = upper(rtrim("product_number"))
    is_held_out = pmod(xxhash64("customer_id", normalized_product), lit(10)) == 0
    train_df = star.lines.filter(~is_held_out)
    held_out_pairs, train_pairs = (
        set(to_tuples(lines_df.select("customer_id", normalized_product).dropna()))
        for lines_df in (star.lines.filter(is_held_out), train_df)
    )
    recommendations_df = baskets.recommend_products(
        Star(star.customers, star.products, train_df)
    )
    hits = held_out_pairs & set(
        to_tuples(recommendations_df.select("customer_id", "product_number"))
    )

    bestsellers = (
        pd.Series([product for _, product in train_pairs]).value_counts().index[:100]
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in held_out_pairs}
        for product in [p for p in bestsellers if (customer, p) not in train_pairs][:5]
    }
    assert len(hits) > 1.2 * len(held_out_pairs & baseline)


def test_corrupted_erp_ids_link_to_correct_customers(spark, medium_folder):
    bronze = read_sources(spark, medium_folder)
    customer_ids_sql = """SELECT 'KN-' || customer_number[3:], any_value(customer_id) FROM result
                WHERE customer_number LIKE 'KN%0' GROUP BY 1 HAVING count(*) = 1"""
    expected = dict(
        to_tuples(run_reference_sql(medium_folder, "dim_customers", customer_ids_sql))
    )
    # Inject a synthetic typo: replace the first zero of some IDs with the letter O.
    mistyped_cid = when(col("cid").isin(*expected), overlay("cid", lit("O"), 4))
    locations_df = bronze.locations.withColumn(
        "cid", mistyped_cid.otherwise(col("cid"))
    )
    corrupted_bronze = Tables(
        lambda name: locations_df if name == schemas.LOCATIONS else bronze[name]
    )

    links_pdf = linking.link_unmatched_erp_rows(
        corrupted_bronze, build_silver_tables(corrupted_bronze, AS_OF)
    ).toPandas()
    assert links_pdf.confidence.between(0, 1).all()
    mistyped_pdf = links_pdf[links_pdf.cid.str.startswith("KN-O", na=False)]
    assert len(mistyped_pdf) > 200
    assert (
        mistyped_pdf.cid.str.replace("O", "0").map(expected) == mistyped_pdf.cst_id
    ).mean() >= 0.95


def test_link_confidence_is_calibrated(spark):
    """The customers, the unknown ERP IDs and the four corruption types are synthetic."""
    rng = random.Random(1)
    customer_numbers = [
        f"KN{number:06d}" for number in rng.sample(range(100_000), 50_000)
    ]
    known_numbers = customer_numbers[:46_000]
    unknown_numbers = customer_numbers[46_000:]

    def inject_typo(number: str) -> str:
        pos = rng.randrange(2, len(number))
        replacement = rng.choice([f"–{number[pos]}", "", "O", rng.choice("0123456789")])
        return number[:pos] + replacement + number[pos + 1 :]

    expected = {inject_typo(number): number for number in known_numbers[:4000]}
    # Ties are broken by smallest ID, so IDs must not correlate with which rows were corrupted.
    customer_ids = rng.sample(range(-len(known_numbers), 0), len(known_numbers))
    bronze = bronze_tables(
        spark,
        crm_cust_info=[
            (*customer, *[None] * 5) for customer in zip(customer_ids, known_numbers)
        ],
        erp_loc_a101=[
            (cid, "DE") for cid in (*expected, *known_numbers[5000:], *unknown_numbers)
        ],
    )
    links_pdf = linking.link_unmatched_erp_rows(
        bronze, build_silver_tables(bronze, AS_OF)
    ).toPandas()
    links_pdf["right"] = links_pdf.cid.map(expected) == links_pdf.cst_key
    bins = links_pdf.groupby(np.digitize(links_pdf.confidence, [0.2, 0.4, 0.8]))
    assert len(bins) == 4 and bins.size().min() > 50
    assert (bins.right.mean() - bins.confidence.mean()).abs().max() < 0.08


def test_link_confidence_reflects_match_strength(spark):
    def make_customer(
        customer_id: int, customer_number: str | None, gender: str = "F"
    ) -> tuple:
        return (customer_id, customer_number, "", "", "S", gender, datetime(2020, 1, 1))

    birth_date = date(1980, 1, 1)
    bronze = bronze_tables(
        spark,
        crm_cust_info=[
            make_customer(1, "KN100"),
            make_customer(200, None),
            make_customer(3, "KN551"),
            make_customer(4, "KN552", "M"),
        ],
        erp_cust_az12=[
            ("NASNASKN100", birth_date, "F"),
            ("KN55X", birth_date, "M"),
            ("NAS", birth_date, "F"),
        ],
        erp_loc_a101=[("KN-100", "DE"), ("KN–200", "DE"), (None, "DE")],
    )
    links_df = linking.link_unmatched_erp_rows(
        bronze, build_silver_tables(bronze, AS_OF)
    )
    ranked_df = links_df.orderBy(desc("confidence"), "cid")
    assert to_tuples(ranked_df.select("cid", "cst_id", "evidence")) == [
        ("NASNASKN100", 1, "same_number"),
        ("KN–200", 200, "same_digits"),
        ("KN55X", 4, "one_edit"),
        (None, None, None),
        ("NAS", None, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.customer_segments,
        models.repeat_purchase_scores,
        models.forecast_category_demand,
        models.predict_product_line,
    ],
)
def test_models_handle_small_and_empty_inputs(
    spark, awkward_folder, empty_folder, query
):
    predictions = query(spark, awkward_folder).toArrow().columns[-1]
    assert len(predictions) > 0 and predictions.null_count == 0
    assert query(spark, empty_folder).isEmpty()
