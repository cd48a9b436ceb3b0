"""An LSM-style index of line hashes, stored as levels of sorted runs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from smeltery.runtime import shuffle_partitions, create_small_df
from smeltery.session import default_settings
from smeltery.sources.store import Contents, TableStore

_RUN_COLUMNS = "line_hash binary, owner bigint"
_REPEAT_COLUMNS = "line_hash binary, doc_id bigint"
# With one file per bucket, this lets a sort-merge join reuse a run's stored sort order.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineIndex:
    """Tracks the document that owns each line hash and the documents that duplicate it.

    A run is a Parquet table bucketed and sorted by hash, so it can be joined to a batch without
    being shuffled or sorted again. Each batch adds a run to level 0. When a level reaches
    ``fanout`` runs, they are compacted into one run at the next level, so the number of runs to
    join against grows logarithmically with the number of batches.

    Changes under ``root`` are not visible to new readers until :meth:`commit`. ``buckets`` is
    fixed by the first commit and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.fanout = fanout
        self.store = TableStore(spark, root)
        self.buckets = (
            self.store.marks.get("buckets") or buckets or shuffle_partitions(spark)
        )
        self.discard()

    def discard(self) -> None:
        """Roll back the batches added since the last commit."""
        num_levels = sum(name.startswith("level_") for name in self.store.tables)
        self.levels = [
            list(self.store.tables[f"level_{i}"].folders) for i in range(num_levels)
        ]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark reads bucket metadata only from its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, df: DataFrame) -> str:
        run = self.store.new_folder("runs")
        writer = df.repartition(self.buckets, "line_hash").write
        bucketed_writer = writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as name, default_settings(
            self.spark, _BUCKET_ORDERING_CONF
        ):
            bucketed_writer.saveAsTable(
                name, "parquet", path=f"{self.store.root}/{run}"
            )
        return run

    def read(self, run: str) -> DataFrame:
        """Read one of the runs in ``levels`` as a bucketed table."""
        location = f"{self.store.root}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_COLUMNS}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @property
    def runs(self) -> list[str]:
        """The runs of all levels, oldest first."""
        return [run for level in reversed(self.levels) for run in level]

    def owners(self, lines: DataFrame) -> DataFrame:
        """Return ``line_hash`` and ``owner`` for each distinct indexed hash in ``lines``."""
        hashes = lines.select("line_hash").distinct()
        matches = (
            hashes.join(self.read(run).hint("merge"), "line_hash") for run in self.runs
        )
        empty_df = create_small_df(self.spark, [], StructType.fromDDL(_RUN_COLUMNS))
        return reduce(DataFrame.union, matches, empty_df)

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not yet indexed."""
        for run in self.runs:
            candidates = candidates.join(
                self.read(run).hint("merge"), "line_hash", "left_anti"
            )
        return candidates

    def add(self, candidates: DataFrame) -> DataFrame:
        """Insert the candidates whose hash is not yet indexed and return the inserted rows.

        ``candidates`` must have one ``owner`` per ``line_hash``.
        """
        run = self._write(
            self.unseen(candidates.select("line_hash", col("owner").cast("bigint")))
        )
        inserted = self.read(run)
        for level in count():
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return inserted
            run = self._write(
                reduce(DataFrame.union, map(self.read, self.levels[level]))
            )
            self.levels[level] = []

    def repeats(self) -> DataFrame:
        """Return ``line_hash`` and ``doc_id`` for committed duplicates, one row per occurrence."""
        empty_table = Contents(StructType.fromDDL(_REPEAT_COLUMNS))
        return self.store.scan(self.store.tables.get("repeats", empty_table))

    def commit(self, repeats: DataFrame) -> None:
        """Atomically commit the current load's runs and its ``repeats``.

        Each ``repeats`` row has a ``line_hash`` and the ``doc_id`` of a non-owner containing it.
        """
        schema = StructType.fromDDL(_RUN_COLUMNS)
        tables = {
            f"level_{i}": Contents(schema, tuple(runs))
            for i, runs in enumerate(self.levels)
        }
        repeats_table = self.store.write_more(
            "repeats", repeats.select("line_hash", "doc_id")
        )
        self.store.commit(tables | {"repeats": repeats_table}, buckets=self.buckets)
