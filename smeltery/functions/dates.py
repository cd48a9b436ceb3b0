"""Expressions for dates and yyyyMMdd integer dates, all independent of the session time zone."""

import itertools
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    format_string,
    get,
    lit,
    make_date,
    raise_error,
    struct,
    trunc,
    when,
)

from smeltery.functions.logic import ColumnOrName, any_of, column, integer_divide

# Inclusive bounds for a plausible business date, as yyyyMMdd integers.
EARLIEST_DATE_NUMBER = 19000101
LATEST_DATE_NUMBER = 20500101

# Maximum days per month, indexed by month number. Month 0 has no valid days.
_MONTH_LENGTHS = "array(0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, cast from a string to avoid time zone conversion."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_int_date(number: ColumnOrName, strict: bool = False) -> Column:
    """Parse an eight-digit yyyyMMdd integer into a date.

    Null, zero, negative values and other lengths return null. An invalid date such as 20230230
    also returns null, or fails the job if ``strict``. Extracting the date parts arithmetically
    is several times faster than casting to a string and parsing it.
    """
    number = column(number)
    year = integer_divide(number, 10_000)
    month = integer_divide(number, 100) % 100
    day = number % 100
    is_day_in_range = (number - 1) % 100 < get(expr(_MONTH_LENGTHS), month.cast("int"))
    # 29 February is invalid in years not divisible by 4 and century years not divisible by 400.
    is_invalid_leap_day = (number % 4_00_00).isin(1_02_29, 2_02_29, 3_02_29)
    is_invalid_leap_day |= (number % 400_00_00).isin(100_02_29, 200_02_29, 300_02_29)

    parsed = when(is_day_in_range & ~is_invalid_leap_day, make_date(year, month, day))
    if strict:
        parsed = parsed.otherwise(
            raise_error(format_string("Impossible date: %d", number))
        )
    return when(number.between(1000_00_00, 9999_99_99), parsed)


def implausible_date_number(
    number: ColumnOrName,
    earliest: int = EARLIEST_DATE_NUMBER,
    latest: int = LATEST_DATE_NUMBER,
) -> Column:
    """Check whether an integer date is out of range, including zero and non-eight-digit values."""
    return ~column(number).between(earliest, latest)


def is_out_of_order(columns: Sequence[ColumnOrName]) -> Column:
    """Check whether any column is greater than one listed after it.

    All pairs are compared, not just adjacent ones, because an intermediate value may be null.
    """
    return any_of(a > b for a, b in itertools.combinations(map(column, columns), 2))


def nullify_future_date(date_col: ColumnOrName, as_of: datetime) -> Column:
    """Replace dates later than the ``as_of`` date with null."""
    date_col = column(date_col)
    return when(date_col <= lit(as_of.date()), date_col)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def age_in_years(birthdate: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return age in whole years. In non-leap years, 29 February birthdays fall on 1 March."""

    def month_day(date_col: ColumnOrName) -> Column:
        return F.month(date_col) * 100 + dayofmonth(date_col)

    return (
        F.year(as_of)
        - F.year(birthdate)
        - (month_day(as_of) < month_day(birthdate)).cast("int")
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that orders timestamps newest first, with nulls last.

    This lets ``min`` over a struct combine a descending timestamp with ascending tie-breakers.
    """
    timestamp = column(timestamp)
    age = timestamp_literal(datetime(1970, 1, 1)) - timestamp
    return struct(timestamp.isNull().alias("undated"), age.alias("age"))
