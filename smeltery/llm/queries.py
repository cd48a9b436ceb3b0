"""Predefined queries that take ``(spark, folder)`` and run one operator on a full corpus table.

Large outputs such as texts and token ids are reported as SHA-256 digests.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from smeltery.llm import byte_bpe
from smeltery.llm.decontamination import benchmark_hits
from smeltery.llm.exact_dedup import exact_duplicates
from smeltery.llm.jaccard_join import JoinSettings, near_duplicate_groups
from smeltery.llm.language_id import identify_languages, train_language_model
from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.token_counts import count_tokens
from smeltery.llm.toxicity import score_categories, train_chain
from smeltery.llm.vocabularies import vocabulary_path
from smeltery.llm.warc_reader import read_warc
from smeltery.llm.warc_writer import PAGE_ID_FIELD, payload_digest, write_warc
from smeltery.runtime import scratch_path, snapshot, snapshot_result

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(query: Callable) -> str:
    """Return the DuckDB SQL equivalent of an exact query. It reads views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )


def sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag toxic documents using a classifier chain that predicts junk first, then toxicity."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    categories = labels.select("doc_id", (1 - col("quality")).alias("junk"), "toxic")
    scores = score_categories(docs, train_chain(docs, categories, ["junk", "toxic"]))
    is_toxic = (col("toxic_score") > 0.5).alias("toxic")
    return scores.select("doc_id", is_toxic, "toxic_score", "junk_score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    docs = read_table(spark, folder, "documents")
    return exact_duplicates(docs, describe={"text_sha256": sha256}).drop("content_hash")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    settings = JoinSettings(shingle_words=3, threshold=0.9)
    return near_duplicate_groups(read_table(spark, folder, "documents"), settings)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), vocabulary_path(PIECE_MODEL)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, read them back and resolve revisit records to their responses."""

    def round_trip() -> DataFrame:
        archive_dir = scratch_path(spark, "archives")
        write_warc(read_table(spark, folder, "pages"), archive_dir)
        records = read_warc(spark, archive_dir).select(
            col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to",
        )
        records = snapshot(records, "records")
        responses = records.filter("record_type = 'response'")
        targets = responses.drop("record_type", "refers_to").withColumnRenamed(
            "page_id", "target"
        )
        revisits = records.filter("record_type = 'revisit'").selectExpr(
            "page_id", "record_type", "refers_to AS record_id"
        )
        resolved_revisits = revisits.join(targets, "record_id", "left")
        return responses.unionByName(
            resolved_revisits, allowMissingColumns=True
        ).selectExpr(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "target AS refers_to",
        )

    return snapshot_result(spark, round_trip, "archived-pages")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, training on 75% of the corpus and holding out the rest."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", coalesce(held_out, lit(False)).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"]).drop("shares")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to byte-level BPE token ids and decode them back to text."""
    docs = read_table(spark, folder, "documents")
    return byte_bpe.encode(docs, vocabulary_path(BYTE_RANKS), decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha256("token_ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one document."""
    cleaned = drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    text_digest = sha256(coalesce("text", lit(""))).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)
