"""WARC reader and writer tests. All pages, archives and corruption are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from smeltery.llm.warc_reader import SPLIT_BYTES, read_warc
from smeltery.llm.warc_writer import write_warc
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import to_multiset, create_df

PAGE_COLUMNS = "page_id bigint, url string, html string"


def record(block: bytes, note: bytes = b"plain") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: %s\r\ncontent-length: %d" % (
        note,
        len(block),
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


# Each payload embeds WARC records or markers. The second ends at the same offset as its enclosing
# record, so parsing from the false record boundary realigns with the real ones.
NESTED_WARC_PAYLOADS = [
    record(b"inner") * 30,
    record(b"inner")[:-4],
    record(record(b"deep")),
    b"WARC/1.1\r\n" * 50,
]


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 701])
def test_round_trip(spark, tmp_path, split_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        *(block.decode() for block in NESTED_WARC_PAYLOADS),
        "long " * 20_000,
    ] * 2 + ["alone"]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        (None, None, "one"),
        *[(99, "http://example.com/\r\n\r\nWARC/1.1", "twice")] * 2,
    ]
    folder = str(tmp_path / "ar chives+1")
    write_warc(with_clashing_columns(create_df(spark, PAGE_COLUMNS, rows)), folder)
    records = read_warc(spark, folder, split_bytes).collect()

    responses = {row.record_id: row for row in records if row.record_type == "response"}
    pages = []
    for row in records:
        response = responses[row.refers_to or row.record_id]
        digest = base64.b32encode(hashlib.sha1(response.payload).digest()).decode()
        assert row.fields["warc-payload-digest"] == f"sha1:{digest}"
        assert row is response or not row.payload
        pages.append(
            (
                row.fields.get("warc-page-id"),
                response.fields["warc-page-id"],
                response.payload,
            )
        )
    latest_id_by_html = {
        html or "": str(page_id) for page_id, _, html in rows if page_id is not None
    }
    assert len(responses) == len(latest_id_by_html)
    input_pages = [
        (None if page_id is None else str(page_id), html or "")
        for page_id, _, html in rows
    ]
    assert to_multiset(pages) == to_multiset(
        (page_id, latest_id_by_html[html], html.encode())
        for page_id, html in input_pages
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_warc(
        create_df(spark, PAGE_COLUMNS, rows), str(tmp_path / "out"), min_revisit_bytes=3
    )
    revisits_df = read_warc(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert [row.fields["warc-page-id"] for row in revisits_df.collect()] == ["2"]


def test_reads_plain_and_gzipped_third_party_archives(spark, tmp_path):
    blocks = [
        *NESTED_WARC_PAYLOADS,
        b"",
        gzip.compress(record(b"inner")),
        bytes(range(256)),
    ] * 3
    records = [record(block, b"folded\r\n\t" + b"x" * 3000) for block in blocks]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    # At compression level 0, the nested gzip member appears verbatim in the outer member.
    (tmp_path / "b 100%.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record, 0) for raw_record in records)
    )
    (tmp_path / "empty.warc").touch()
    actual_df = read_warc(spark, str(tmp_path), split_bytes=2500).select(
        "payload", "fields.note"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(block, "folded " + "x" * 3000) for block in blocks] * 2
    )


def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 2)[:-9]
    )
    with pytest.raises(
        PythonException, match=f"No record starts at byte {len(record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert to_multiset(
        read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == to_multiset([[b"whole"]])
