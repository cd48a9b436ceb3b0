"""Locate and read tokenizer vocabulary files."""

import os

from pyspark.sql import SparkSession

from smeltery.sources.files import FileSystem


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return f"{directory.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file as bytes. Paths without a scheme resolve against the local working directory."""
    path = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return FileSystem(spark, path).read(path)
