"""Column expressions shared by the reports.

All are built-in Spark expressions, so they compile into whole-stage code and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerview.schemas import AMOUNT, FRACTION, MONEY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """A two-decimal money value as an exact decimal(12,2)."""
    return _col(c).cast(MONEY)


def fraction(c: ColumnOrName) -> Column:
    """A two-decimal fraction such as a discount, as an exact decimal(4,2)."""
    return _col(c).cast(FRACTION)


def line_amount(
    price: ColumnOrName = "unitprice",
    quantity: ColumnOrName = "quantity",
    discount: ColumnOrName = "discount",
) -> Column:
    """Discounted value of an order line: price x quantity x (1 - discount).

    Computed in exact decimals and never rounded; null when any input is null.
    The raw price and discount are first read as two-decimal values.
    """
    return (money(price) * _col(quantity) * (F.lit(1) - fraction(discount))).cast(
        AMOUNT
    )


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def calendar_date(c: ColumnOrName) -> Column:
    """The calendar day of a timestamp; the time of day is dropped."""
    return _col(c).cast("date")


# Text layouts accepted for dates in extracts, tried in this order: ISO with
# or without a time, then month/day/year with an optional 24-hour time.
DATE_TEXT_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd",
    "M/d/yyyy H:mm[:ss]",
    "M/d/yyyy",
)


def date_from_text(c: ColumnOrName, formats: tuple[str, ...] = DATE_TEXT_FORMATS) -> Column:
    """The calendar day of a date written as text in any of ``formats``.

    Each layout is tried with ``try_to_timestamp``, so text that fits none
    of them gives null instead of failing the query.
    """
    column = _col(c)
    parsed = [F.try_to_timestamp(column, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("date")


def calendar_year(c: ColumnOrName) -> Column:
    return F.year(_col(c))


def calendar_quarter(c: ColumnOrName) -> Column:
    return F.quarter(_col(c))


def in_year(c: ColumnOrName, year: int) -> Column:
    """True when a timestamp falls on a day of ``year`` (1 Jan to 31 Dec).

    Written as a half-open range on the raw timestamp, so the bounds are
    plain literals that reach the Parquet scan as pushed filters.
    """
    # Text literals cast to timestamp_ntz carry no time zone, unlike Python
    # datetimes, which PySpark converts through the local zone.
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    column = _col(c)
    return (column >= start) & (column < end)


def sum_amount(c: ColumnOrName) -> Column:
    """Exact sum of amounts: nulls skipped, null when all values are null."""
    return F.sum(_col(c)).cast(AMOUNT)
