"""Tests for reading extract files. All file contents, including malformed lines, are synthetic."""

import gzip
from datetime import date, datetime

import pytest

from smeltery import schemas
from smeltery.schemas import DATE, INT, TEXT, TIMESTAMP, table
from smeltery.sources.archive import restore_files
from smeltery.sources.extracts import (
    Extract,
    find_extracts,
    parse_lines,
    read_extract,
    scan_files,
)
from tests.support import to_multiset, create_df, to_tuples

PAIR = table(n=INT, s=TEXT)


def test_parse_lines_reports_first_reject_reason(spark):
    expected_reasons = {
        ",,,": None,
        '-007, "a ,2024-02-29,2024-02-29 23:59:59\r': None,
        f"1,{'🌲' * 50},,2024-02-29": None,
        " ": "field_count",
        '1,"a,b",,': "field_count",
        "+1,,,": "bad_value",
        "-,,,": "bad_value",
        "1 ,,,": "bad_value",
        "2147483648,,,": "bad_value",
        ",,2023-02-29,": "bad_value",
        ",,2023-2-1,": "bad_value",
        ",,,2023-02-01 10:00": "bad_value",
        ",,,2023-02-01\r\r": "bad_value",
        f"x,{'a' * 51},,": "bad_value",
        f"1,{'a' * 50} ,,": "too_long",
    }
    lines_df = create_df(
        spark,
        "id string, line_text string",
        [(line, line) for line in expected_reasons],
    )
    parsed_df = parse_lines(lines_df, table(n=INT, s=TEXT, d=DATE, t=TIMESTAMP))
    assert dict(to_tuples(parsed_df.select("id", "reason"))) == expected_reasons
    assert to_tuples(parsed_df.filter("reason IS NULL").select("n", "s", "d", "t")) == [
        (None, None, None, None),
        (-7, ' "a ', date(2024, 2, 29), datetime(2024, 2, 29, 23, 59, 59)),
        (1, "🌲" * 50, None, datetime(2024, 2, 29)),
    ]


def test_multi_split_file_skips_header_once_and_preserves_line_numbers(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines = {n: f"{n},x" if n % 7 else f"bad {n}" for n in range(1, 400)}
    lines |= dict.fromkeys(range(50, 400, 50), "")
    (tmp_path / "big [1].csv").write_bytes("\r\n".join(lines.values()).encode())

    extract = read_extract(spark, str(tmp_path / "big [1].csv"), PAIR)
    valid_line_numbers = [n for n, line in lines.items() if "," in line and n > 1]
    expected_rejects = [
        (n, line) for n, line in lines.items() if line.startswith("bad")
    ]
    assert to_multiset(extract.rows) == to_multiset(
        ("big [1].csv", n, "x") for n in valid_line_numbers
    )
    assert to_multiset(extract.rejects.select("line_no", "line_text")) == to_multiset(
        expected_rejects
    )


def test_reject_limit_applies_per_file(spark, tmp_path):
    (tmp_path / "at limit.csv").write_text("n,s\n1,a\nx,a\nx,a\n")
    (tmp_path / "over.csv").write_text("n,s\n2,a\nx,a\nx,a\nx,a\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"n,s\n3,a\n"))
    extract = read_extract(spark, str(tmp_path), PAIR, max_rejects=2)
    assert to_multiset(extract.rows.select("n")) == to_multiset([(1,), (3,)])
    assert extract.rejects.count() == 5
    assert sorted(to_tuples(extract.files)) == [
        ("at limit.csv", 3, 2, "loaded", 1),
        ("over.csv", 4, 3, "failed", 0),
        ("packed.csv.gz", 1, 0, "loaded", 1),
    ]


@pytest.mark.parametrize("name", ["a/b: (c) 100%+.csv", "y._COPYING_", "", "_hidden"])
def test_file_restored_in_parts_is_read_as_one_file(spark, tmp_path, name):
    bad_line_numbers = (2, 4, 5, 9, 11)
    lines = [
        ("t", name, n, "bad" if n in bad_line_numbers else f"{n},x")
        for n in range(1, 12)
    ]
    restore_files(
        create_df(spark, "extract_lines", lines), str(tmp_path), lines_per_volume=4
    )
    assert len(list(tmp_path.rglob("part-*"))) == 3

    extract = read_extract(spark, str(tmp_path), PAIR)
    assert to_multiset(extract.rows) == to_multiset(
        (name, n, "x") for n in (3, 6, 7, 8, 10)
    )
    assert to_multiset(extract.rejects.select("file_name", "line_no")) == to_multiset(
        (name, n) for n in bad_line_numbers
    )
    assert to_tuples(extract.files) == [(name, 10, 5, "loaded", 5)]


def test_same_named_files_in_different_folders_are_validated_separately(
    spark, tmp_path
):
    for year, text in (("2024", "n,s\n1,a\n"), ("2025", "n,s\n2,a\nbad\n")):
        (tmp_path / year).mkdir()
        (tmp_path / year / "part.csv").write_text(text)
    for paths in (str(tmp_path), [str(path) for path in tmp_path.glob("*/*.csv")]):
        extract = read_extract(spark, paths, PAIR, max_rejects=0)
        assert to_tuples(extract.rows) == [("2024/part.csv", 1, "a")]


@pytest.mark.parametrize(
    ("header", "max_rejects", "written_again"),
    [
        ("\ufeffK,V", None, False),
        ("k,v", 1, False),
        ("x,y", None, True),
        ("k,v", 0, True),
    ],
)
def test_staged_rows_are_rewritten_only_when_some_are_dropped(
    spark, tmp_path, header, max_rejects, written_again
):
    source = tmp_path / "source"
    staging = tmp_path / "staging"
    schema = table(k=TEXT, v=TEXT)
    source.mkdir()
    (source / "a.csv").write_text(f"{header}\n1,a\n\nk,v\n2,b\n")
    (source / "b.csv").write_text(f"{header}\n3,c\nbad\n")
    extract = Extract(
        scan_files(spark, [str(source)]), schema, "", max_rejects, str(staging)
    )
    staged_df = spark.read.schema(schema).parquet(str(staging / extract.gather_rows()))
    expected = [("1", "a"), ("k", "v"), ("2", "b")] + [("3", "c")] * (max_rejects != 0)
    assert to_multiset(staged_df) == to_multiset(expected) and extract.row_count == len(
        expected
    )
    assert (staging / "rows").exists() == written_again


def test_extracts_are_found_by_name(spark, tmp_path):
    for name in (
        "crm/cust_info.csv",
        "erp/CUST_AZ12.csv",
        "crm_prd_info/1.csv",
        "loc_a101.csv.bak",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    paths_by_table = find_extracts(spark, str(tmp_path), list(schemas.BRONZE))
    assert {name: paths for name, paths in paths_by_table.items() if paths} == {
        schemas.CUSTOMERS: [f"{tmp_path}/crm/cust_info.csv"],
        schemas.PRODUCTS: [f"{tmp_path}/crm_prd_info"],
        schemas.DEMOGRAPHICS: [f"{tmp_path}/erp/CUST_AZ12.csv"],
    }


def test_missing_source_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_extracts(spark, str(tmp_path / "mistyped"), list(schemas.BRONZE))
