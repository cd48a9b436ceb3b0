"""Test that estimates stay within their documented error bounds."""

import bisect
from collections import defaultdict
from datetime import date, timedelta

import pytest

from smeltery.operators import sketches
from smeltery.queries import estimates
from tests.support import run_reference_sql, create_df, to_tuples


@pytest.fixture(params=["large_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True, params=[1, sketches.MERGE_FAN_IN])
def merge_fan_in(request, monkeypatch, configure):
    """Exercise each of the two sketch merge levels, with some empty input partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", request.param)


def close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_key_overlap(spark, folder):
    expected = {
        link: counts
        for link, *counts in to_tuples(run_reference_sql(folder, "exact_key_overlap"))
    }
    actual = to_tuples(estimates.approx_key_overlap(spark, folder))
    assert len(actual) == 5
    for link, child_keys, parent_keys, shared_keys in actual:
        exact_child, exact_parent, exact_shared = expected.get(link, (0, 0, 0))
        assert close(child_keys, exact_child) and close(parent_keys, exact_parent)
        assert close(
            shared_keys, exact_shared, exact_child + exact_parent - exact_shared
        )


def test_heavy_keys(spark, folder):
    expected = {
        row[:2]: row[2]
        for row in to_tuples(run_reference_sql(folder, "exact_key_counts"))
    }
    one_percent = sum(expected.values()) / 2 / 100
    actual = {
        row[:2]: row[2] for row in to_tuples(estimates.approx_heavy_keys(spark, folder))
    }
    assert {
        key for key in expected if key[1] is not None and expected[key] >= one_percent
    } <= set(actual)
    for key, estimated_count in actual.items():
        assert key[1] is not None and expected[key] >= one_percent / 2
        assert abs(estimated_count - expected[key]) <= one_percent / 2


def test_active_customers(spark, folder):
    buyers_by_day = dict(to_tuples(run_reference_sql(folder, "daily_buyers")))
    actual = to_tuples(estimates.approx_active_customers(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(buyers_by_day)
    for day, daily_count, trailing_count in actual:
        trailing_buyers = set().union(
            *(
                buyers_by_day.get(day - timedelta(days_ago), ())
                for days_ago in range(30)
            )
        )
        assert close(daily_count, len(buyers_by_day[day])) and close(
            trailing_count, len(trailing_buyers)
        )


def test_daily_sketches_support_arbitrary_date_ranges(spark):
    visits = [(date(2024, 1, day), buyer) for day in range(1, 9) for buyer in (0, day)]
    daily_sketches = sketches.build_daily_sketches(
        create_df(spark, "d date, k bigint", visits), "d", "k"
    )
    assert to_tuples(
        sketches.estimate_distinct_between(
            daily_sketches, date(2024, 1, 2), date(2024, 1, 4)
        )
    ) == [(4,)]
    assert to_tuples(
        sketches.estimate_distinct_between(
            daily_sketches, date(2030, 1, 1), date(2030, 1, 2)
        )
    ) == [(0,)]


def test_amount_percentiles(spark, folder):
    amounts_by_month = dict(to_tuples(run_reference_sql(folder, "monthly_amounts")))
    actual = defaultdict(dict)
    for month, percentile, amount in to_tuples(
        estimates.approx_amount_percentiles(spark, folder)
    ):
        values, actual[month][percentile] = amounts_by_month[month], amount
        assert amount in values
        assert (
            bisect.bisect_left(values, amount)
            <= (percentile / 100 + 0.005) * len(values) + 1
        )
        assert (
            bisect.bisect_right(values, amount)
            >= (percentile / 100 - 0.005) * len(values) - 1
        )
    assert actual.keys() == amounts_by_month.keys()
    for amount_by_percentile in actual.values():
        quantiles = [
            amount_by_percentile[percentile] for percentile in estimates.PERCENTILES
        ]
        assert quantiles == sorted(quantiles)
