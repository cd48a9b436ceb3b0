"""Streaming jobs for order line deliveries. None uses a watermark, so late data is not dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, window

from smeltery.functions.dates import implausible_date_number, is_out_of_order
from smeltery.functions.logic import any_of
from smeltery.functions.measures import inconsistent_measures
from smeltery.incremental.sales import SalesTable, define_daily_totals
from smeltery.plans.gold import fact_sales
from smeltery.plans.silver import clean_sales
from smeltery.schemas import (
    BRONZE,
    DELIVERED_AT,
    FACT_SALES,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
)
from smeltery.session import LARGE_STATE_SETTINGS
from smeltery.sources.store import Contents, TableStore
from smeltery.streaming.job import StreamingJob


class _AppendJob(StreamingJob):
    """Base class for jobs that append each micro-batch to a single table."""

    table: str

    def write_batch(
        self, store: TableStore, batch_df: DataFrame
    ) -> dict[str, Contents]:
        return {self.table: store.write_more(self.table, batch_df)}

    def result(self) -> DataFrame:
        return self.open_store().read(self.table)


class FactFeed(_AppendJob):
    """Clean order lines, look up keys in static dimensions and append to the sales fact table."""

    table = FACT_SALES

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        customers: DataFrame,
        products: DataFrame,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, inbox, root, files_per_batch)
        self._dimensions = (customers, products)

    def stream(self) -> DataFrame:
        return fact_sales(
            clean_sales(self.deliveries(SALES)), *self._dimensions, DELIVERED_AT
        )


class DistinctLines(_AppendJob):
    """Deduplicate raw order lines, appending each once with its first delivery timestamp.

    ``dropDuplicates`` keeps an arbitrary duplicate within a batch rather than the earliest. This
    job uses a stateful aggregation instead and emits a line only in the batch that first saw it.
    """

    table = "distinct_lines"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def stream(self) -> DataFrame:
        lines_df = self.deliveries(SALES).withColumn("batch_time", current_timestamp())
        distinct_df = lines_df.groupBy(*BRONZE[SALES].names).agg(
            F.min(DELIVERED_AT).alias("first_delivered_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return distinct_df.filter("is_new").drop("is_new")


class DailySales(StreamingJob):
    """Maintain totals per order date, retracting an order's previous lines on redelivery."""

    def stream(self) -> DataFrame:
        return self.deliveries(SALES)

    def write_batch(
        self, store: TableStore, batch_df: DataFrame
    ) -> dict[str, Contents]:
        # A single delivery's files may span multiple micro-batches.
        return SalesTable(store, [define_daily_totals()]).write_merge(
            batch_df, whole_deliveries=False
        )

    def result(self) -> DataFrame:
        totals_spec = define_daily_totals()
        totals_df = SalesTable(self.open_store(), [totals_spec]).totals(totals_spec)
        return totals_df.select(*totals_spec.groups, *totals_spec.measures)


class SalesQualityMonitor(StreamingJob):
    """Count data quality defects in incoming lines over 24-hour windows sliding every six hours.

    State grows by only four rows per day regardless of volume, so each batch writes it in full.
    """

    table = "sales_quality"
    output_mode = "complete"
    settings = {"spark.sql.shuffle.partitions": "4"}

    def stream(self) -> DataFrame:
        defect_flags = {
            "bad_date_lines": any_of(map(implausible_date_number, SALES_DATES)),
            "date_order_lines": is_out_of_order(SALES_DATES),
            "bad_measure_lines": inconsistent_measures(*SALES_MEASURES),
        }
        metrics_df = (
            self.deliveries(SALES)
            .withColumns(defect_flags)
            .groupBy(window(DELIVERED_AT, "24 hours", "6 hours"))
            .agg(
                count("*").alias("line_count"),
                *(count_if(name).alias(name) for name in defect_flags),
                (count_if(any_of(map(col, defect_flags))) / count("*")).alias(
                    "defect_rate"
                ),
            )
        )
        return metrics_df.select(
            col("window.start").alias("period_start"), *metrics_df.columns[1:]
        )

    def write_batch(
        self, store: TableStore, batch_df: DataFrame
    ) -> dict[str, Contents]:
        return {self.table: store.write(self.table, batch_df)}

    def result(self) -> DataFrame:
        return self.open_store().read(self.table)
