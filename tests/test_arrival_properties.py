"""Late-extract counts against a brute-force model on random order and line rows.

Order days and load days are drawn around month ends, where "one calendar
month later" is easiest to get wrong. All ids and dates are made up.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerview.operators.arrivals import late_extracts
from ledgerview.schemas import RAW_SCHEMAS

# Order days at month ends (1996 is a leap year) and load days on and
# around the day one month later, so rows on the boundary are common.
_order_days = st.sampled_from(
    [dt.date(1996, 1, d) for d in (28, 29, 30, 31)] + [dt.date(1996, 2, 29), dt.date(1996, 3, 31)]
)
_load_days = st.sampled_from(
    [dt.date(1996, 2, d) for d in (27, 28, 29)]
    + [dt.date(1996, 3, d) for d in (1, 28, 29, 30, 31)]
    + [dt.date(1996, 4, d) for d in (1, 29, 30)]
    + [dt.date(1996, 5, 1)]
)
_hours = st.integers(min_value=0, max_value=23)

orders = st.lists(st.tuples(st.integers(1, 4), _order_days, _hours, _load_days), max_size=8)
lines = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), _load_days), max_size=10)


def month_later(day: dt.date) -> dt.date:
    year, month = (day.year + 1, 1) if day.month == 12 else (day.year, day.month + 1)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def brute_force(order_rows, line_rows):
    first_day = {}
    for orderid, day, _, _ in order_rows:
        first_day[orderid] = min(day, first_day.get(orderid, day))
    per_day = defaultdict(lambda: [0, 0, 0, 0, 0, None])

    def count(load_day, order_day, slot):
        row = per_day[load_day]
        row[slot] += 1
        if order_day is None:
            row[4] += 1
        elif load_day > month_later(order_day):
            row[slot + 1] += 1
            gap = (load_day - order_day).days
            row[5] = gap if row[5] is None else max(row[5], gap)

    for _, day, _, load_day in order_rows:
        count(load_day, day, 0)
    for orderid, load_day in line_rows:
        count(load_day, first_day.get(orderid), 2)
    return sorted((day, *values) for day, values in per_day.items())


def _ts(day: dt.date, hour: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_rows=orders, line_rows=lines)
def test_late_extracts_match_a_brute_force_count(spark, order_rows, line_rows):
    order_names = RAW_SCHEMAS["customer_orders"].fieldNames()
    line_names = RAW_SCHEMAS["orderdetails"].fieldNames()
    order_df = spark.createDataFrame(
        [
            tuple({"orderid": o, "orderdate": _ts(d, h), "loadedat": _ts(ld, 7)}.get(n) for n in order_names)
            for o, d, h, ld in order_rows
        ],
        RAW_SCHEMAS["customer_orders"],
    )
    line_df = spark.createDataFrame(
        [tuple({"orderid": o, "loadedat": _ts(ld, 5)}.get(n) for n in line_names) for o, ld in line_rows],
        RAW_SCHEMAS["orderdetails"],
    )
    got = sorted(tuple(r) for r in late_extracts(order_df, line_df).collect())
    assert got == brute_force(order_rows, line_rows)
