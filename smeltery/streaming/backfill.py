"""Backfill a streaming job in batches, stopping and resuming it after each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from smeltery.incremental.deliveries import split_into_batches
from smeltery.sources.archive import restore_files
from smeltery.streaming.job import StreamingJob


def backfill_deliveries(
    job: StreamingJob, deliveries_df: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Replay deliveries through the job's inbox, oldest first, and return its final table."""
    for batch_df in split_into_batches(deliveries_df, num_batches):
        batch_df.write.mode("append").parquet(job.inbox)
        job.catch_up()
    return job.result()


def backfill_files(
    job: StreamingJob, archive_df: DataFrame, num_batches: int = 2
) -> DataFrame:
    """Replay all archived extract files through the job's inbox and return its final table."""
    name = col("file_name")
    first, last = archive_df.agg(F.min(name), F.max(name)).first()
    # Pin the first and last files: with few files, hashing alone could put them all in one batch.
    bucket = (
        when(name == first, 0)
        .when(name == last, num_batches - 1)
        .otherwise(crc32(name) % num_batches)
    )
    for batch_index in range(num_batches):
        restore_files(archive_df.filter(bucket == batch_index), job.inbox)
        job.catch_up()
    return job.result()
