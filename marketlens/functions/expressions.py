"""Column expressions shared by the reports. All are Spark built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money sums are reported as decimal(38,2).
MONEY_SUM = "decimal(38,2)"
# Operands are narrowed to 20 digits before an exact division, so Spark keeps 18 decimal places in the quotient
# (wider operands keep only 6, and rounding that to 2 places could round twice).
_NARROW_MONEY = "decimal(20,2)"
_NARROW_COUNT = "decimal(20,0)"


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price_per_unit") -> Column:
    """quantity x unit price as an exact decimal(21,2); NULL if either side is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money expression as decimal(38,2); NULL over no non-NULL values."""
    return F.sum(c).cast(MONEY_SUM)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name exactly as stored; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def percent_rounded(part: Column, whole: Column, scale: int = 2) -> Column:
    """part / whole x 100 rounded half away from zero, computed exactly in decimal; NULL if whole is 0 or NULL."""
    num = part.cast(_NARROW_COUNT) * F.lit(100)
    return F.round(F.try_divide(num.cast("decimal(23,0)"), whole.cast(_NARROW_COUNT)), scale).cast(MONEY_SUM)


def money_ratio_percent_rounded(part: Column, whole: Column, scale: int = 2) -> Column:
    """Money part / money whole x 100, rounded half away from zero, exact; NULL if whole is 0 or NULL."""
    num = part.cast(_NARROW_MONEY) * F.lit(100)
    return F.round(F.try_divide(num.cast("decimal(23,2)"), whole.cast(_NARROW_MONEY)), scale).cast(MONEY_SUM)


def days_between(end: str | Column, start: str | Column) -> Column:
    """end - start in whole days (int); NULL if either date is NULL."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)


def as_date(value: str | dt.date) -> Column:
    """A date literal from an ISO string or a date."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def months_before(value: str | dt.date, months: int) -> dt.date:
    """The calendar date ``months`` months before ``value``, clamped to the month's end like add_months."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    year, month0 = divmod(value.year * 12 + (value.month - 1) - months, 12)
    last_day = calendar.monthrange(year, month0 + 1)[1]
    return dt.date(year, month0 + 1, min(value.day, last_day))
