"""Folder and small-file operations on any storage configured for Spark: local, HDFS or cloud."""

import re
import uuid

from pyspark.sql import SparkSession

_claimed: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path (with scheme), independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        if not self.is_folder(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def file_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each non-hidden file under a folder, recursively."""
        sizes = []
        statuses = self._fs.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            if (name := status.getPath().getName()).startswith((".", "_")):
                continue
            sizes += (
                [status.getLen()]
                if status.isFile()
                else self.file_sizes(f"{folder}/{name}")
            )
        return sizes

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def claim(self, parent: str, prefix: str) -> str:
        """Return a unique folder name in ``parent`` and record it as owned by this application."""
        name = f"{prefix}-{uuid.uuid4().hex[:8]}"
        _claimed.add(f"{parent}/{name}")
        return name

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder only if this application registered it with :meth:`claim`."""
        if folder not in _claimed:
            return False
        self._fs.delete(self._path(folder), True)
        _claimed.discard(folder)
        return True

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)


class TemporaryFolder(FileSystem):
    """A new, uniquely named folder inside ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/smeltery-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._own)
        self._fs.delete(self._own, True)
