"""Line-level deduplication to remove boilerplate such as menus and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from smeltery.llm.line_index import LineIndex
from smeltery.llm.sieve import bloom_might_contain, sparse_join
from smeltery.llm.tasks import repartition_small_input, quoted
from smeltery.runtime import scratch_path, snapshot, snapshot_result

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
BATCHES = 4


def _lines(text: Column | str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _extract_line_occurrences(df: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of each trimmed line of at least ``min_length`` characters."""
    lines = df.select(
        "doc_id", "version", posexplode(_lines("text")).alias("line_no", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    hashed = stripped.withColumn("line_hash", unhex(md5(_lowercase_ascii(col("line")))))
    return hashed.filter(length("line") >= min_length).drop("line")


def _compute_batch_boundaries(df: DataFrame, batches: int) -> list[int]:
    """Return ids that split the rows into roughly equal batches. They don't affect the output."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    return sorted(set(df.agg(percentile_approx("doc_id", quantiles)).first()[0] or []))[
        :-1
    ]


def _index_and_find_duplicates(
    occurrences: DataFrame, batches: int, index: LineIndex
) -> DataFrame:
    """Index each batch and return the occurrences of lines owned by another document."""
    owners = index.owners(occurrences)
    # Process batches in descending id order, so the first owner recorded for a line is final.
    for batch_id in reversed(range(batches)):
        by_line = occurrences.filter(col("batch") == batch_id).groupBy("line_hash")
        owners = owners.union(index.add(by_line.agg(F.max("doc_id").alias("owner"))))
    owned_lines = owners.withColumnRenamed("owner", "doc_id")
    return occurrences.drop("batch").join(
        owned_lines, ["line_hash", "doc_id"], "left_anti"
    )


def _find_lines_to_drop(
    df: DataFrame,
    index: LineIndex | None,
    min_length: int,
    min_documents: int,
    batches: int,
) -> DataFrame:
    spark = df.sparkSession
    index = index or LineIndex(spark, scratch_path(spark, "line-index"))
    index.discard()
    bounds = _compute_batch_boundaries(df, batches)
    batch_id = sum(((col("doc_id") > bound).cast("int") for bound in bounds), lit(0))
    batched = _extract_line_occurrences(
        repartition_small_input(df), min_length
    ).withColumn("batch", batch_id)
    occurrences = snapshot(batched, "sightings", partition_by=["batch"])
    has_history = bool(index.runs)
    duplicates = snapshot(
        _index_and_find_duplicates(occurrences, len(bounds) + 1, index), "unowned"
    )
    index.commit(duplicates)

    repeats = index.repeats()
    if has_history:
        # Prefilter historical duplicates: only lines in the current load need to be shuffled.
        repeats = repeats.filter(
            bloom_might_contain(duplicates.select("line_hash").distinct(), "line_hash")
        )
    doc_counts = repeats.groupBy("line_hash").agg(
        (count_distinct("doc_id") + 1).alias("holders")
    )
    # Materializing this side forces a new shuffle, which lets AQE split a skewed join key.
    common_lines = snapshot(
        doc_counts.filter(col("holders") >= min_documents), "common"
    )
    dropped = duplicates.join(common_lines, "line_hash", "left_semi")
    return dropped.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("dropped")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove common lines from each row's ``text`` and add ``n_lines`` and ``n_dropped``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key
    of at least ``min_length`` code points that occurs in at least ``min_documents`` documents is
    kept only in the one with the largest id. Keys are compared by a 128-bit hash.

    Documents are added to a :class:`LineIndex` in ``batches`` id ranges. Pass a persistent
    ``index`` to deduplicate incrementally against earlier loads, whose documents keep the lines
    they own. A document is counted once no matter how often it is loaded, so full or partial
    reruns are safe. Only hashes and the texts that lose a line are shuffled.

    A null or empty text counts as one empty line and is returned unchanged. Rows sharing an id
    count as one document. Rows with a null id are neither counted nor changed. Existing
    ``n_lines`` and ``n_dropped`` columns are replaced. Empty input produces an empty result.
    """
    column_names = [
        name for name in docs.columns if name.lower() not in ("n_lines", "n_dropped")
    ]
    passthrough = struct(
        *(quoted(name) for name in column_names if name != "text")
    ).alias("others")
    df = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), passthrough
    )
    # Distinguish different texts that share an id, since line numbers are specific to each text.
    df = df.withColumn("version", xxhash64("text"))
    docs_with_id = df.filter("doc_id IS NOT NULL").drop("others")
    lines_to_drop = snapshot_result(
        docs.sparkSession,
        lambda: _find_lines_to_drop(
            docs_with_id, index, min_length, min_documents, batches
        ),
        "dropped-lines",
    )

    joined = sparse_join(df, lines_to_drop, ["doc_id", "version"], "left")
    # Using explode ensures each text is split once rather than once per line lookup.
    joined = joined.withColumn("lines", explode(array(_lines("text"))))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned = array_join(transform(retained_indices, lambda i: get("lines", i)), "\n")
    columns = {name: col("others")[name] for name in column_names} | {
        "text": coalesce(cleaned, "text"),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    }
    return joined.select(*(column.alias(name) for name, column in columns.items()))
