"""Helpers for deliveries: batches of rows sharing a ``delivered_at`` (null for the initial load)."""

import itertools
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from smeltery.functions.dates import timestamp_literal
from smeltery.operators.joins import join_groups
from smeltery.operators.rows import union_all
from smeltery.schemas import DELIVERED_AT, TIMESTAMP

# Set on null-key rows so that they only replace rows from the same delivery when it is replayed.
KEYLESS_DELIVERY = "keyless_delivery"


def as_initial_load(raw: DataFrame) -> DataFrame:
    """Add a null ``delivered_at`` so that a full load sorts before all other deliveries."""
    return raw.withColumn(DELIVERED_AT, lit(None).cast(TIMESTAMP))


def compute_batch_cutoffs(deliveries: DataFrame, num_batches: int) -> list[datetime]:
    """Return the end times of ``num_batches`` equal intervals that cover all deliveries."""
    earliest, latest = deliveries.agg(F.min(DELIVERED_AT), F.max(DELIVERED_AT)).first()
    if earliest is None:
        return [datetime.min] * num_batches
    return [
        latest - (latest - earliest) * i // num_batches
        for i in reversed(range(num_batches))
    ]


def filter_delivered_between(
    df: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return rows delivered after ``start``, if given, up to and including ``end``."""
    if start is not None:
        df = df.filter(col(DELIVERED_AT) > timestamp_literal(start))
    return df.filter(col(DELIVERED_AT) <= timestamp_literal(end))


def split_into_batches(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` batches of complete deliveries, oldest first."""
    bounds = itertools.pairwise([None, *compute_batch_cutoffs(deliveries, num_batches)])
    return [filter_delivered_between(deliveries, start, end) for start, end in bounds]


def mark_keyless(df: DataFrame, key: str) -> DataFrame:
    """Add :data:`KEYLESS_DELIVERY`, set to the delivery time where ``key`` is null."""
    return df.withColumn(KEYLESS_DELIVERY, when(isnull(key), col(DELIVERED_AT)))


def flag_latest_deliveries(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    whole_deliveries: bool = True,
) -> DataFrame:
    """Union stored and incoming rows, flagging each key's latest delivery in ``survives``.

    ``is_incoming`` identifies each row's source. If both inputs contain the same delivery for a
    key, the incoming rows are treated as a replay and replace the stored ones. If
    ``whole_deliveries`` is false, they are another part of that delivery and both are kept.
    """
    inputs = {False: stored, True: incoming}
    combined = union_all(
        df.withColumn("is_incoming", lit(flag)) for flag, df in inputs.items()
    )
    recency = struct(DELIVERED_AT, *(["is_incoming"] if whole_deliveries else []))
    latest = combined.groupBy(*keys).agg(F.max(recency).alias("_latest"))
    joined = join_groups(combined, latest, keys, "left")
    return joined.select(
        *combined.columns, (recency == col("_latest")).alias("survives")
    )


def get_surviving_rows(df: DataFrame) -> DataFrame:
    """Return the rows marked as latest by :func:`flag_latest_deliveries`, dropping its flags."""
    return df.filter("survives").drop("is_incoming", "survives")
