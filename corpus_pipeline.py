"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is written as Parquet and read by the next stage, so losing an executor recomputes only
part of one stage. All stages but the last return the ``documents`` schema and drop other columns.
See each stage's operator for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from smeltery.llm import byte_bpe
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.jaccard_join import drop_near_duplicates
from smeltery.llm.language_id import filter_by_language, train_language_model
from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.queries import BYTE_RANKS, read_table
from smeltery.llm.tasks import text_or_empty
from smeltery.llm.vocabularies import vocabulary_path
from smeltery.runtime import snapshot, snapshot_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and drop those with no dominant language."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across documents and update ``n_chars``. No documents are dropped."""
    cleaned = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``token_ids``; ``lossless`` flags an exact round trip."""
    hashed = docs.select(
        *DOCUMENT_COLUMNS, sha2(text_or_empty(), 256).alias("text_sha256")
    )
    columns = ["doc_id", "lang", "source", "text_sha256"]
    encoded = byte_bpe.encode(
        hashed, vocabulary_path(BYTE_RANKS), keep=columns, decode_again=True
    )
    lossless = sha2("decoded", 256) == col("text_sha256")
    return encoded.withColumn("lossless", lossless).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the token ids of the documents that pass every stage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for name, stage in filter_stages:
            docs = snapshot(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return snapshot_result(spark, run_stages, "corpus")
