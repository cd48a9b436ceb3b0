"""Validate and repair order line measures, where amount should equal quantity times unit price.

Both repairs must read the original values, so apply them in one ``select`` or
``withColumns``. Multiplication uses 64-bit integers so that 32-bit inputs cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, when

from smeltery.functions.logic import ColumnOrName, column, integer_divide


def repair_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``quantity * abs(price)``; if that is null, fall back to the amount when positive."""
    amount = column(amount)
    expected_amount = column(quantity) * F.abs(column(price).cast("bigint"))
    return coalesce(expected_amount, when(amount > 0, amount))


def repair_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the price if positive, otherwise ``amount / quantity`` truncated toward zero."""
    price = column(price)
    implied_price = integer_divide(amount, nullif(quantity, lit(0)))
    return when(price > 0, price).otherwise(implied_price)


def inconsistent_measures(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Check for a null or non-positive measure, or ``amount != quantity * price``. Never null."""
    quantity, price = column(quantity), column(price)
    is_valid = (
        (quantity > 0)
        & (price > 0)
        & (column(amount) == quantity.cast("bigint") * price)
    )
    return ~is_valid.eqNullSafe(True)


def is_null_or_negative(value: ColumnOrName) -> Column:
    """Check whether a value, such as a cost, is null or negative."""
    value = column(value)
    return value.isNull() | (value < 0)
