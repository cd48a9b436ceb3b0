"""Base class for streaming jobs with a file source, a checkpoint and exactly-once table writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from smeltery import schemas
from smeltery.runtime import scratch_space, create_small_df
from smeltery.session import default_settings
from smeltery.sources.files import escape_glob
from smeltery.sources.store import Contents, TableStore


class StreamingJob(ABC):
    """A job that reads new files from ``inbox`` and stores its tables and checkpoint in ``root``.

    Each micro-batch commits its batch id atomically with its tables. Spark replays the last batch
    after a crash, and the stored id makes that replay idempotent. The job holds no other state,
    so a new instance with the same ``root`` resumes where the previous one stopped.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.root = root
        self.files_per_batch = files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame that feeds the sink."""

    @abstractmethod
    def write_batch(
        self, store: TableStore, batch_df: DataFrame
    ) -> dict[str, Contents]:
        """Stage the table changes for one micro-batch without committing them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def open_store(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/tables")

    def reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d")

    def deliveries(self, table: str) -> DataFrame:
        """Stream a bronze table's Parquet deliveries from the inbox."""
        schema = schemas.delivery_schema(schemas.BRONZE[table])
        return self.reader().schema(schema).parquet(escape_glob(self.inbox))

    def _commit_batch(
        self, store: TableStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        # A new checkpoint has a new query id and restarts batch ids at 0.
        stream_id = json.loads(store.files.read(f"{self.root}/checkpoint/metadata"))[
            "id"
        ]
        committed_batch_id = store.marks.get("batch_id", -1)
        if (
            batch_id < committed_batch_id
            or store.marks.get("stream_id", stream_id) != stream_id
        ):
            raise RuntimeError(
                f"The checkpoint under {self.root} doesn't belong to its tables."
            )
        if batch_id == committed_batch_id:
            # This batch is already committed, but it must still run to update any streaming state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_space(self.spark):
            store.commit(
                self.write_batch(store, batch_df),
                batch_id=batch_id,
                stream_id=stream_id,
            )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="5 minutes"``."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(partial(self._commit_batch, self.open_store()))
        )
        # A query copies the session configuration when it starts.
        with default_settings(self.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available files, then stop. Create empty tables if none has ever arrived."""
        self.start(availableNow=True).awaitTermination()
        store = self.open_store()
        if not store.tables:
            store.commit(
                self.write_batch(
                    store, create_small_df(self.spark, [], self.stream().schema)
                )
            )
