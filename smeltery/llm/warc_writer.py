"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from smeltery.llm.sieve import bloom_might_contain
from smeltery.runtime import scratch_space, snapshot

# An extension header field, as permitted by the WARC standard.
PAGE_ID_FIELD = "WARC-Page-ID"

_CRLF = "\r\n"
_HTTP_HEAD = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's conv and of RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        )
        return concat(*(lpad(part, 8, "0") for part in parts))

    # Bind the hash to a lambda variable so it is computed once for all four parts.
    digits = transform(array(sha1(payload)), hex_to_base32)[0]
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _make_record_id(*id_columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(to_json(struct(*id_columns)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_records(df: DataFrame, captured_at: datetime) -> DataFrame:
    """Serialize rows as WARC records. A row with an ``original`` record ID becomes its revisit."""
    is_revisit = isnotnull("original")
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = concat(
        lit(_HTTP_HEAD), length("payload").cast("string"), lit(2 * _CRLF)
    )
    # Escape line breaks in the URL to prevent header injection.
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escaped_url,
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": col("original"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(payload),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    headers = concat_ws(_CRLF, lit("WARC/1.1"), *lines, lit(""), http_header)
    return df.select(concat(headers.cast("binary"), payload).cast("string"))


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to the new directory ``path``.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest
    ID is written as a response and the rest as revisits of it. Only potential duplicate payloads
    are shuffled. Each task writes one archive through Spark's output committer.

    A null ``html`` becomes an empty payload. A null ``url`` or ``page_id`` omits that header
    field, and null IDs sort lowest. Among duplicate rows, one is chosen as the response.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    df = pages.select(col("page_id").cast("bigint"), col("url").cast("string"), payload)
    df = df.withColumn("digest", payload_digest("payload"))
    payload_hash = xxhash64("payload")
    id_columns = ("page_id", "url", "digest")
    with scratch_space(pages.sparkSession):
        duplicate_hashes = (
            df.groupBy(payload_hash.alias("glance"))
            .count()
            .filter("count > 1")
            .drop("count")
        )
        maybe_duplicate = bloom_might_contain(
            snapshot(duplicate_hashes, "repeated"), payload_hash
        )
        unique = df.filter(~maybe_duplicate).withColumn(
            "record_id", _make_record_id(*id_columns)
        )

        # The row number distinguishes duplicate rows and is stable once materialized.
        record_id = _make_record_id(
            *id_columns, monotonically_increasing_id().alias("row_no")
        )
        dedup_columns = {"record_id": record_id, "content": sha2("payload", 256)}
        candidates = snapshot(
            df.filter(maybe_duplicate).withColumns(dedup_columns), "suspects"
        )
        by_content = candidates.filter(length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = by_content.agg(
            F.max(struct("page_id", "record_id"))["record_id"].alias("original")
        )
        # Materializing this side forces a new shuffle, which lets AQE split skewed partitions.
        matched = candidates.join(snapshot(originals, "responses"), "content", "left")
        matched = matched.withColumn("original", nullif("original", "record_id"))

        all_pages = unique.unionByName(matched, allowMissingColumns=True)
        records = _serialize_records(all_pages, captured_at or datetime.now(UTC))
        records.write.text(path, compression="none", lineSep=2 * _CRLF)
