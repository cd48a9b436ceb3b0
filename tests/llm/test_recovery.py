"""Test that operators that persist intermediate results recover from mid-task failures."""

from functools import partial

from smeltery.llm.exact_dedup import exact_duplicates
from smeltery.llm.jaccard_join import near_duplicate_groups
from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.warc_reader import read_warc
from smeltery.llm.warc_writer import write_warc
from smeltery.runtime import run_in_parallel
from smeltery.sources.tables import Tables
from tests.llm.support import documents
from tests.support import to_multiset
from tests.test_recovery import inject_task_failures


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    ids = range(30)
    source_df = documents(
        spark, [(n, f"the made-up text of group {n // 3}") for n in ids]
    )
    docs_df = inject_task_failures(Tables(lambda _: source_df))["documents"]

    def round_trip_warc(df):
        write_warc(
            df.selectExpr("doc_id page_id", "doc_id url", "text html"),
            f"{tmp_path}/out",
        )
        records_df = read_warc(spark, f"{tmp_path}/out")
        return records_df.selectExpr(
            "bigint(target_uri) AS doc_id", "isnull(refers_to) AS original"
        )

    cases = [
        (exact_duplicates, "kept", lambda n: n % 3 == 0),
        (near_duplicate_groups, "component_id", lambda n: n - n % 3),
        (drop_repeated_lines, "n_dropped", lambda n: int(n % 3 < 2)),
        (round_trip_warc, "original", lambda n: n % 3 == 2),
    ]

    def run_operator(operator, column):
        return to_multiset(operator(docs_df).select("doc_id", column))

    actual = run_in_parallel(
        spark, *(partial(run_operator, *case[:2]) for case in cases)
    )
    assert actual == [
        to_multiset((n, expected_fn(n)) for n in ids) for *_, expected_fn in cases
    ]
