"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Synthetic texts that cover edge cases in how whitespace, case and letters are defined.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\x0b\x0c\r \n\n",
    "one",
    "One\ttwo",
    " one  two ",
    "ÉCOLE école İstanbul ǅ ß \u212a",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile",
    "\x00nul\x00",
    "語語語 😀😀 e\u0301 \U0010ffff \ufeff\ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁marked▁▁",
    "it's I'LL 've 1234567 3.14 ١٢٣ ...!!!   \n  x",
    "123 456 ?!",
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "content content_hash size count name block group tiles shingle line line_hash line_no lines "
    "version batch dropped others whole kept kept_0 column_0 keep_id digest payload score shares "
    "n_lines n_tokens n_words hit_words component_id lang_pred token_ids fold terms row odd.name"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to Parquet with clashing extra columns. Omitted tables are empty."""
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, schema)
        for column_name in CLASHING_NAMES:
            table = table.append_column(column_name, pa.repeat("extra", len(rows)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
