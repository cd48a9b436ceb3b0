"""Exact deduplication by 128-bit content hash, verified by byte comparison."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    unhex,
)

from smeltery.llm.sieve import bloom_might_contain
from smeltery.llm.tasks import repartition_small_input, quoted
from smeltery.runtime import snapshot, snapshot_result

TextNormalizer = Callable[[Column], Column]


def squeeze_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces need no replacement."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def hash_128(content: Column) -> Column:
    return unhex(md5(content))


def _normalize_text(normalise: TextNormalizer) -> Column:
    return normalise(coalesce(col("text").cast("string"), lit("")))


def _select_canonical_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pick a canonical row per ``keys`` group, adding ``keep_id``, ``group_size`` and ``kept``."""
    # Materialize so that the row number is stable and can distinguish identical rows.
    df = snapshot(df.withColumn("row_no", monotonically_increasing_id()), "hashes")
    sort_key = struct(isnull("doc_id"), "doc_id", "row_no")
    groups = df.groupBy(*keys).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("size")
    )
    # Materializing this side forces a new shuffle, which lets AQE split a skewed group.
    joined = df.join(snapshot(groups.filter("size > 1"), "groups"), list(keys), "left")
    dedup_columns = {
        "keep_id": coalesce("keeper.doc_id", "doc_id"),
        "group_size": coalesce("size", lit(1)),
        "kept": coalesce("keeper.row_no", "row_no") == col("row_no"),
    }
    return joined.withColumns(dedup_columns).drop("keeper", "size", "row_no")


def exact_duplicates(
    docs: DataFrame,
    normalise: TextNormalizer = squeeze_whitespace,
    describe: Mapping[str, TextNormalizer] | None = None,
    content_hash: TextNormalizer = hash_128,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_hash`` for each row.

    Rows are duplicates if their normalized texts are equal, and each group keeps its smallest id.
    Grouping shuffles hashes rather than texts. Only texts in multi-row groups are re-read and
    compared, and a group with a hash collision is split by text. ``describe`` adds columns
    derived from the normalized text.

    Null text is treated as empty, and null ids sort last. Among identical rows, exactly one is
    kept. Empty input produces an empty result.
    """
    content = col("content")
    extra_columns = {
        name: transform(content) for name, transform in (describe or {}).items()
    }

    def hash_texts(df: DataFrame) -> DataFrame:
        texts = df.select("doc_id", _normalize_text(normalise).alias("content"))
        return texts.withColumns(
            {"content_hash": content_hash(content), **extra_columns}
        )

    def build() -> DataFrame:
        df = docs.select("doc_id", "text")
        hashes = hash_texts(repartition_small_input(df)).drop("content")
        grouped = snapshot(_select_canonical_rows(hashes, ["content_hash"]), "grouped")
        is_candidate = bloom_might_contain(
            grouped.filter("group_size > 1").select("doc_id"), "doc_id"
        )
        candidates = hash_texts(df.filter(is_candidate))
        texts_by_hash = (
            candidates.select("content_hash", "content")
            .distinct()
            .groupBy("content_hash")
        )
        collisions = snapshot(texts_by_hash.count().filter("count > 1"), "collisions")
        if not collisions.isEmpty():
            colliding_rows = candidates.join(collisions, "content_hash", "left_semi")
            regrouped = _select_canonical_rows(
                colliding_rows, ["content_hash", "content"]
            ).drop("content")
            grouped = grouped.join(collisions, "content_hash", "left_anti").unionByName(
                regrouped
            )
        return grouped.select(
            "doc_id", "keep_id", "group_size", "kept", *extra_columns, "content_hash"
        )

    return snapshot_result(docs.sparkSession, build, "duplicates")


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextNormalizer = squeeze_whitespace
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all their original columns."""
    duplicates = exact_duplicates(docs, normalise).filter("group_size > 1")
    is_candidate = bloom_might_contain(duplicates.select("doc_id"), "doc_id")
    row_struct = struct(*map(quoted, docs.columns)).alias("whole")
    candidates = docs.filter(is_candidate).select(
        "doc_id", _normalize_text(normalise).alias("content"), row_struct
    )
    non_canonical = duplicates.filter("NOT doc_id <=> keep_id").withColumnRenamed(
        "doc_id", "loser"
    )
    join_condition = expr("doc_id <=> loser") & (
        hash_128(candidates.content) == non_canonical.content_hash
    )
    deduplicated = candidates.join(
        non_canonical, join_condition, "left_anti"
    ).dropDuplicates(["doc_id", "content"])
    return docs.filter(~is_candidate).union(deduplicated.select("whole.*"))
