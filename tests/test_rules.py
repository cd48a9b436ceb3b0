"""Test edge cases of the column-level transformation rules."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, lit

from smeltery.functions import dates, logic, measures, text
from smeltery.plans import silver
from tests.support import create_df, to_tuples


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a rule on column ``v`` and maps each input to its result."""

    def evaluate(rule, values, data_type="string") -> dict:
        return dict(
            to_tuples(
                create_df(spark, f"v {data_type}", [(v,) for v in values]).select(
                    "v", rule
                )
            )
        )

    return evaluate


@pytest.mark.parametrize(
    ("labels", "cases"),
    [
        (
            silver.MARITAL_STATUSES,
            {" s ": "Single", "M": "Married", "X": "n/a", "": "n/a"},
        ),
        (
            silver.CRM_GENDERS,
            {"f": "Female", "Female": "n/a", "M\t": "n/a", None: "n/a"},
        ),
        (silver.ERP_GENDERS, {"female ": "Female", "M": "Male", " ": "n/a"}),
        (silver.PRODUCT_LINES, {"R ": "Road", "s": "Other Sales", None: "n/a"}),
    ],
)
def test_decode(apply, labels, cases):
    assert apply(text.decode("v", labels), cases) == cases


def test_standardize_preserves_unmapped_values(apply):
    cases = {
        "de": "Germany",
        "USA ": "United States",
        " France": "France",
        "US\t": "US\t",
    }
    cases |= {" ": "n/a", None: "n/a"}
    rule = text.standardize("v", silver.COUNTRIES)
    assert apply(rule, cases) == cases
    assert all(before == after for before, after in apply(rule, cases.values()).items())


def test_split_key(apply):
    cases = {
        "AB-CD-EF-12": ["AB_CD", "EF-12"],
        "AB-CD": ["AB_CD", ""],
        None: [None, None],
    }
    assert apply(array(*text.split_key("v")), cases) == cases


def test_strip_prefix_removes_one_occurrence(apply):
    cases = {
        "NASAW1": "AW1",
        "nasAW1": "AW1",
        "NASNAS1": "NAS1",
        "NAS": "",
        " NAS1": " NAS1",
    }
    assert apply(text.strip_prefix("v", "NAS"), cases) == cases


def test_remove_separator_preserves_other_dashes(apply):
    cases = {"A-W-1": "AW1", "A–1": "A–1", None: None}
    assert apply(text.remove_separator("v", "-"), cases) == cases


def test_normalize_key_preserves_leading_spaces_and_accents(apply):
    cases = {"ab  ": "AB", " ab": " AB", "é\t": "É\t"}
    assert apply(text.normalize_key("v"), cases) == cases


def test_contains_text_treats_wildcards_as_literals(apply):
    cases = {"xA%_b": True, "aXYb": False, None: None}
    assert apply(text.contains_text("v", "a%_B"), cases) == cases


def test_padded_side(apply):
    cases = {" a": "leading", "a ": "trailing", " ": "both", "": None, "\ta\xa0": None}
    assert apply(text.padded_side("v"), cases) == cases


def test_coalesce_known_returns_first_known_value(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Female", "Female"),
        ("n/a", None, "n/a"),
    ]
    df = create_df(spark, "crm string, erp string, chosen string", cases)
    assert (
        to_tuples(df.withColumn("chosen", text.coalesce_known(["crm", "erp"]))) == cases
    )


def test_default_if_null_preserves_negatives(apply):
    assert apply(logic.default_if_null("v", 0), [None, -3], "int") == {None: 0, -3: -3}


def test_parse_int_date_matches_python_date(apply):
    def parse_with_python(number: int) -> date | None:
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    numbers = [*range(2023_00_00, 2025_00_00), *range(1000_02_29, 9999_99_99, 1_00_00)]
    assert apply(dates.parse_int_date("v"), numbers, "int") == {
        n: parse_with_python(n) for n in numbers
    }


@pytest.mark.parametrize("strict", [False, True])
def test_parse_int_date_returns_null_for_malformed_input(apply, strict):
    numbers = [
        None,
        0,
        2013011,
        9990101,
        201301011,
        -2013010,
        -20130101,
        2**31 - 1,
        -(2**31),
    ]
    assert apply(dates.parse_int_date("v", strict), numbers, "int") == dict.fromkeys(
        numbers
    )


def test_strict_parsing_raises_on_invalid_calendar_date(spark):
    with pytest.raises(PySparkException, match="Impossible date: 20130230"):
        create_df(spark, "v int", [(20130230,)]).select(
            dates.parse_int_date("v", True)
        ).collect()


def test_nullify_future_date_preserves_today(apply):
    today = date(2025, 1, 1)
    past_date = date(1916, 2, 10)
    cases = {date(2025, 1, 2): None, today: today, past_date: past_date}
    assert (
        apply(dates.nullify_future_date("v", datetime(2025, 1, 1, 23)), cases, "date")
        == cases
    )


def test_leap_day_birthdays_fall_on_march_first_in_non_leap_years(apply):
    cases = {date(2021, 2, 28): 20, date(2021, 3, 1): 21, date(2024, 2, 29): 24}
    assert (
        apply(dates.age_in_years(lit(date(2000, 2, 29)), "v"), cases, "date") == cases
    )


def test_measure_repairs_use_original_values(spark):
    cases = [
        (50, 2, 25, 50, 25, False),
        (None, 2, 25, 50, 25, True),
        (-50, 2, 25, 50, 25, True),
        (70, 2, 25, 50, 25, True),
        (50, 2, None, 50, 25, True),
        (50, 2, -25, 50, 25, True),
        (70, 2, -25, 50, 35, True),
        (50, 2, 0, 0, 25, True),
        (7, 2, None, 7, 3, True),
        (-7, 2, None, None, -3, True),
        (None, 2, -25, 50, None, True),
        (None, 2, None, None, None, True),
        (50, 0, None, 50, None, True),
        (50, None, 25, 50, 25, True),
        (50, -2, 25, -50, 25, True),
        (50, -2, -25, -50, -25, True),
        (1, 99999, 99999, 9999800001, 99999, True),
        (-(2**31), -1, -(2**31), -(2**31), 2**31, True),
    ]
    raw = create_df(
        spark, "amount int, quantity int, price int", [case[:3] for case in cases]
    )
    rules = (
        measures.repair_amount,
        measures.repair_price,
        measures.inconsistent_measures,
    )
    assert to_tuples(raw.select("*", *(rule(*raw.columns) for rule in rules))) == cases
