"""Streaming jobs for customer extracts and customer deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from smeltery.incremental.customers import read_stored_customers, upsert_customers
from smeltery.runtime import run_in_parallel
from smeltery.schemas import BRONZE, CUSTOMERS
from smeltery.sources.extracts import SUFFIXES, Extract, common_folder, scan_lines
from smeltery.sources.files import escape_glob
from smeltery.sources.store import Contents, TableStore
from smeltery.streaming.job import StreamingJob


class CustomerFileIngest(StreamingJob):
    """Append accepted customer extract lines to bronze and quarantine the rejected lines."""

    table = CUSTOMERS
    rejects_table = "rejected_lines"

    def stream(self) -> DataFrame:
        return scan_lines(self.reader(), escape_glob(self.inbox), SUFFIXES)

    def write_batch(
        self, store: TableStore, batch_df: DataFrame
    ) -> dict[str, Contents]:
        extract = Extract(
            batch_df, BRONZE[self.table], common_folder(self.spark, [self.inbox])
        )
        accepted_contents, rejected_contents = run_in_parallel(
            self.spark,
            lambda: store.write_more(self.table, extract.rows),
            lambda: store.write_more(self.rejects_table, extract.rejects),
        )
        return {self.table: accepted_contents, self.rejects_table: rejected_contents}

    def result(self) -> DataFrame:
        return self.open_store().read(self.table)

    def rejects(self) -> DataFrame:
        return self.open_store().read(self.rejects_table)


class CurrentCustomers(StreamingJob):
    """Upsert the latest cleaned row per customer, counting all received rows in ``rows_seen``.

    The stored table is the only state, so nothing is duplicated in Spark's state store.
    """

    def stream(self) -> DataFrame:
        return self.deliveries(CUSTOMERS).withColumn("rows_seen", lit(1).cast("bigint"))

    def write_batch(
        self, store: TableStore, batch_df: DataFrame
    ) -> dict[str, Contents]:
        return upsert_customers(store, batch_df, rows_seen=F.sum("rows_seen"))

    def result(self) -> DataFrame:
        return read_stored_customers(self.open_store())
