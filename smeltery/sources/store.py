"""Parquet table storage with atomic multi-table commits.

Overwriting a table in place leaves it empty if the job fails. Instead, every write goes to a new
folder, and a small versioned JSON manifest lists the folders that make up each table. Until the
manifest is committed, readers see the complete previous snapshot. A store assumes a single writer.
It deletes data only on request, and then only folders written by the same application.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.runtime import create_small_df
from smeltery.sources.files import FileSystem, escape_glob

# Once a table has this many folders, the next append compacts the smaller half of them.
MAX_FOLDERS = 32
SMALL_FILE_BYTES = 32 << 20
MERGED_FILE_BYTES = 128 << 20

_WRITE_FOLDER = re.compile(r"(?P<version>[0-9]+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Contents:
    """The schema and folders of written data. Folder paths are relative to the store root."""

    schema: StructType
    folders: tuple[str, ...] = ()


class TableStore:
    """The tables under ``root``, as of the latest commit when the store was opened.

    New files use the ``compression`` codec, which defaults to the session's codec.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str | None = None):
        self.spark = spark
        self.compression = compression
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.version = 0
        self.tables: dict[str, Contents] = {}
        self.marks: dict[str, int | str] = {}
        if commits := self.files.names(f"{self.root}/_commits"):
            manifest = json.loads(
                self.files.read(f"{self.root}/_commits/{commits[-1]}")
            )
            self.version = manifest["version"]
            self.marks = manifest["marks"]
            self.tables = {
                name: Contents(
                    StructType.fromJson(entry["schema"]), tuple(entry["folders"])
                )
                for name, entry in manifest["tables"].items()
            }

    @staticmethod
    def exists(fs: FileSystem, root: str) -> bool:
        return fs.is_folder(f"{root}/_commits")

    def read(self, table: str) -> DataFrame:
        """Read a table's committed snapshot. Later commits don't affect the returned DataFrame."""
        if table not in self.tables:
            raise LookupError(f"No table {table} has been committed under {self.root}")
        return self.scan(self.tables[table])

    def scan(self, contents: Contents) -> DataFrame:
        """Read the data referenced by ``contents``, whether or not it is committed."""
        if not contents.folders:
            return create_small_df(self.spark, [], contents.schema)
        paths = [escape_glob(f"{self.root}/{folder}") for folder in contents.folders]
        df = self.spark.read.schema(contents.schema).parquet(*paths)
        columns = contents.schema.names
        return df if df.columns == columns else df.select(*columns)

    def size(self, table: str) -> int:
        """Return the storage size in bytes of a table's committed data."""
        return sum(
            self.files.size(f"{self.root}/{name}")
            for name in self.tables[table].folders
        )

    def new_folder(self, table: str) -> str:
        """Allocate a unique data folder path for the next commit, relative to the store root."""
        name = self.files.claim(f"{self.root}/{table}", f"{self.version + 1:08d}")
        return f"{table}/{name}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Contents:
        """Stage rows that will overwrite the table on commit."""
        folder = self.new_folder(table)
        path = f"{self.root}/{folder}"
        df.write.parquet(
            path, partitionBy=list(partition_by), compression=self.compression
        )
        return Contents(df.schema, (folder,))

    def write_more(self, table: str, df: DataFrame) -> Contents:
        """Stage rows that will be appended to the table on commit."""
        return self.extended(table, self.write(table, df))

    def extended(self, table: str, new_contents: Contents) -> Contents:
        """Return the committed data plus ``new_contents``, compacting to bound the folder count."""
        existing = self.tables.get(table, Contents(new_contents.schema))
        if len(existing.folders) >= MAX_FOLDERS:
            folders_by_size = sorted(
                existing.folders,
                key=lambda name: self.files.size(f"{self.root}/{name}"),
            )
            existing = self._merged(
                table, existing, folders_by_size[: len(folders_by_size) // 2]
            )
        return Contents(new_contents.schema, existing.folders + new_contents.folders)

    def _file_sizes(self, folders: Sequence[str]) -> list[int]:
        return [
            size
            for name in folders
            for size in self.files.file_sizes(f"{self.root}/{name}")
        ]

    def _merged(
        self, table: str, contents: Contents, folders: Sequence[str]
    ) -> Contents:
        """Compact ``folders`` into one folder of large files and return the updated contents."""
        num_files = max(sum(self._file_sizes(folders)) // MERGED_FILE_BYTES, 1)
        compacted_df = self.scan(Contents(contents.schema, tuple(folders))).coalesce(
            num_files
        )
        other_folders = tuple(name for name in contents.folders if name not in folders)
        return Contents(
            contents.schema, other_folders + self.write(table, compacted_df).folders
        )

    def merge_small_files(self) -> None:
        """Compact folders with a small average file size, in a single commit.

        Partitioned tables are skipped to preserve their layout.
        """

        def count_excess_files(folders: Sequence[str]) -> int:
            sizes = self._file_sizes(folders)
            return len(sizes) - sum(sizes) // SMALL_FILE_BYTES

        def is_partitioned(folder: str) -> bool:
            return any(
                "=" in name for name in self.files.names(f"{self.root}/{folder}")
            )

        changes = {}
        for table, contents in self.tables.items():
            if any(map(is_partitioned, contents.folders)):
                continue
            while count_excess_files(contents.folders) > 1:
                to_compact = [
                    name for name in contents.folders if count_excess_files([name]) > 0
                ]
                changes[table] = contents = self._merged(table, contents, to_compact)
        if changes:
            self.commit(changes)

    def write_apart(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, Contents]:
        """Stage several tables in one pass, routing each row by ``target_table``."""
        routed_df = df.withColumn("routed_to", target_table)
        (folder,) = self.write(
            next(iter(columns_by_table)), routed_df, ["routed_to"]
        ).folders
        staged = {}
        for table, columns in columns_by_table.items():
            partition = f"{folder}/routed_to={table}"
            self.files.make_folder(f"{self.root}/{partition}")
            staged[table] = Contents(
                StructType([df.schema[col] for col in columns]), (partition,)
            )
        return staged

    def commit(self, changes: Mapping[str, Contents], **marks: int | str) -> None:
        """Atomically commit the table changes along with the progress metadata in ``marks``."""
        tables = self.tables | dict(changes)
        marks = self.marks | marks
        version = self.version + 1
        entries = {
            name: {"schema": contents.schema.jsonValue(), "folders": contents.folders}
            for name, contents in tables.items()
        }
        manifest = json.dumps({"version": version, "marks": marks, "tables": entries})
        self.files.create(
            f"{self.root}/_commits/{version:012d}.json", manifest.encode()
        )
        self.tables, self.marks, self.version = tables, marks, version

    def full_refresh(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and return its newly committed rows."""
        self.commit({table: self.write(table, df, partition_by)})
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, safe to delete once no reader needs them.

        Folders for the next commit are excluded because their writes may still be in progress.
        """
        referenced_folders = {
            tuple(folder.split("/")[:2])
            for contents in self.tables.values()
            for folder in contents.folders
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in self.files.names(self.root)
            for name in self.files.names(f"{self.root}/{table}")
            if (match := _WRITE_FOLDER.fullmatch(name))
            and int(match["version"]) <= self.version
            and (table, name) not in referenced_folders
        ]

    def remove_own_unused(self) -> list[str]:
        """Delete unused folders written by this application and return the other unused folders."""
        return [
            folder
            for folder in self.unused_folders()
            if not self.files.remove_if_own(folder)
        ]
