"""Exact decimal arithmetic for money, shares and ratios.

Amounts stay in ``DecimalType`` end to end; nothing passes through floating
point unless a report asks for a double at the very end. Spark's ``round`` on
decimals rounds half away from zero, which is the rounding used throughout.

Division is the delicate part: Spark sizes the scale of a decimal quotient from
the operand types, and a quotient that is first rounded to six places and then
to two can round twice. The helpers here cast operands to narrow decimal types
so the quotient keeps at least 16 decimal places, which makes the final rounding
exact for any count or day span a shop can have.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Net line amount: quantity x price x (100 - discount) / 100 has at most six
# decimals, so this type holds it exactly.
NET = T.DecimalType(28, 6)
# Sums of nets (Spark widens a decimal sum by ten digits, capped at 38).
NET_SUM = T.DecimalType(38, 6)
LINE_REVENUE = T.DecimalType(24, 2)
CENTS_SUM = T.DecimalType(38, 2)
MARGIN = T.DecimalType(11, 2)

# Operand types for division: an amount with 18 integer digits and a count of
# up to 18 digits keep 20 decimals in the quotient.
_AMOUNT = T.DecimalType(24, 6)
_COUNT = T.DecimalType(18, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct") -> Column:
    """quantity x unit_price x (1 - discount_pct/100), exact; NULL if any input is NULL.

    discount_pct is a percent (12.50 means 12.5 %). The line's own price is used.
    """
    q = _col(quantity).cast(T.DecimalType(10, 0))
    keep = F.lit(Decimal("100")) - _col(discount_pct)
    return (q * _col(unit_price) * keep * F.lit(Decimal("0.01"))).cast(NET)


def line_revenue(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct") -> Column:
    """The net line amount rounded half away from zero to cents."""
    return F.round(net_amount(quantity, unit_price, discount_pct), 2).cast(LINE_REVENUE)


def as_amount(c: Column | str) -> Column:
    """An amount narrowed for division (up to 18 integer digits, 6 decimals)."""
    return _col(c).cast(_AMOUNT)


def as_count(c: Column | str) -> Column:
    """A count or day span narrowed for division."""
    return _col(c).cast(_COUNT)


def rounded_ratio(numerator: Column, denominator: Column, digits: int,
                  out: T.DataType | None = None) -> Column:
    """numerator / denominator rounded half away from zero to ``digits`` places.

    NULL when either side is NULL or the denominator is zero. Operands should be
    decimals (see ``as_amount`` and ``as_count``).
    """
    value = F.round(F.try_divide(numerator, denominator), digits)
    if out is None:
        out = T.DecimalType(38, digits)
    return value.cast(out)


def mean_amount(total: Column, count: Column, digits: int = 2) -> Column:
    """Exact mean of an amount over a count, rounded to ``digits`` places."""
    return rounded_ratio(as_amount(total), as_count(count), digits)


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 x part / whole for counts, rounded half away from zero, as a double."""
    num = (_col(part).cast(T.DecimalType(20, 0)) * F.lit(Decimal("100")))
    return rounded_ratio(num, as_count(whole), digits).cast(T.DoubleType())


def per_year(amount: Column, days: Column, digits: int = 2, years: Decimal | int = 1) -> Column:
    """amount x 365 x years / days, exact, then rounded (a yearly rate from a span)."""
    scaled = (as_amount(amount) * F.lit(Decimal(365) * Decimal(str(years)))).cast(T.DecimalType(30, 6))
    return rounded_ratio(scaled, days.cast(T.DecimalType(10, 0)), digits)



def with_integer_ratio(df, numerator: str, denominator: str, digits: int, name: str):
    """Add ``name`` = numerator / denominator for non-negative integer
    columns, rounded half away from zero to ``digits`` places using integer
    division only: floor((2 n 10^d + m) / 2m) / 10^d. Exact for products of
    large counts, where a decimal quotient could round twice. NULL when the
    denominator is zero or NULL."""
    scaled = f"(CAST({numerator} AS DECIMAL(38,0)) * {2 * 10 ** digits} + CAST({denominator} AS DECIMAL(38,0)))"
    twice = f"(CAST({denominator} AS DECIMAL(38,0)) * 2)"
    value = F.expr(f"CASE WHEN {denominator} > 0 THEN {scaled} div {twice} END")
    return df.withColumn(name, (value.cast(T.DecimalType(38, 0))
                                * F.lit(Decimal(1).scaleb(-digits))).cast(T.DecimalType(38, digits)))
