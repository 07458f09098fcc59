"""Arithmetic on amounts.

Monetary values are summed exactly, so totals do not depend on row order or partitioning. They are cast to double
only when a factor is applied.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    raise_error,
    shiftright,
    sort_array,
    try_multiply,
    try_sum,
    when,
)

MONEY_TYPE = "decimal(28,2)"

# Maximum decimal precision that Spark stores in a single 64-bit integer.
COMPACT_DECIMAL_DIGITS = 18

# Strings that represent a missing amount in an input file.
MISSING_AMOUNTS = ("", "NaN")

_AMOUNT_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_columns(amounts: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, treating null as 0."""
    amounts = list(amounts)
    if all(isinstance(amount, str) for amount in amounts):
        # Building a wide sum as one SQL expression takes one JVM call instead of dozens.
        return expr(" + ".join(f"coalesce(`{name}`, 0)" for name in amounts))
    return reduce(operator.add, map(or_zero, amounts))


def total(amount: Column | str) -> Column:
    """Sum over rows, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(amount))


def _raise_on_overflow(total_or_null: Column) -> Column:
    return coalesce(
        total_or_null, raise_error("a total of money is too large for its type")
    )


def sum_money(amount: Column | str) -> Column:
    """Return the ``total`` as ``MONEY_TYPE``, the decimal type shared by all tables. Raises on overflow."""
    return _raise_on_overflow(total(amount).try_cast(MONEY_TYPE))


def sum_cents(cents: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum integer cents, returning null if there are no values. Raises on overflow regardless of ANSI mode."""
    n_values, cents_sum = (
        agg.over(window) if window else agg for agg in (count(cents), try_sum(cents))
    )
    return when(n_values > 0, _raise_on_overflow(cents_sum))


def multiply_cents(cents: Column | str, n_copies: Column | str) -> Column:
    """Multiply ``cents`` by ``n_copies``. Raises on overflow, like ``sum_cents``."""
    return _raise_on_overflow(try_multiply(cents, n_copies))


def sum_compact_money(column_name: str) -> Column:
    """Sum amounts of up to ``COMPACT_DECIMAL_DIGITS`` digits, as a faster alternative to ``sum_money``.

    A decimal sum exceeds that precision, which makes Spark box the values. To avoid this, the cents are split into
    high and low bits, and each part is summed as a plain integer with headroom against overflow.
    """
    cents_sql = f"coalesce(bigint(`{column_name}` * 100), 0)"
    sum_sql = f"try_sum({cents_sql} >> 28) * {1 << 28}BD + try_sum({cents_sql} & {(1 << 28) - 1})"
    return _raise_on_overflow(from_cents(expr(sum_sql)))


def to_money(amount: Column) -> Column:
    """Cast a double to ``MONEY_TYPE``, rounding to cents. NaN and infinities become 0."""
    return or_zero(amount.try_cast(MONEY_TYPE))


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents, which are equally exact and much faster to sum."""
    return ((col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * expr("0.01BD")).cast(MONEY_TYPE)


def round_for_comparison(amount: Column | str, decimals: int = 6) -> Column:
    """Round a double to remove floating-point error, so that equal amounts compare as equal."""
    return F.round(amount, decimals)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def round_to_tens(amount: Column) -> Column:
    """Round half to even to a multiple of ten, after rounding to four decimals to remove floating-point error."""
    return bround(amount.cast("decimal(32,4)"), -1).cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a plain number with up to ten integer digits and two decimals. Return null for any other input."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(12,2)"))


def sum_by_slot(amount: str, slot_column: str, slots: Iterable[int]) -> Column:
    """Aggregate into an array of sums, one for each of a small set of slots. A slot with no rows is null."""
    return array(
        *(
            expr(f"sum(`{amount}`) FILTER (WHERE `{slot_column}` = {slot})")
            for slot in slots
        )
    )


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. For an even size, average the middle two values."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
