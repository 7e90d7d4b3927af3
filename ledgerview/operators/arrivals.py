"""How late extract rows arrive, per load day.

Orders are often extracted long after they were placed: back-office
corrections, re-sent batches and orders first exported open and later again
with a ship date. Reports for a closed month keep changing while such rows
arrive, so the load days that carry many late rows are worth watching.

Order rows carry their own order date. Order lines take the order date of
their order id, found with one shuffle join on ``orderid`` (order ids are
not skewed: an order has at most a few dozen lines); the per-day counts
that follow are partial aggregates combined map-side into one small row per
load day and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.functions import calendar_date

# An extract row is late when it is loaded on a day after its order day
# plus this many calendar months.
LATE_AFTER_MONTHS = 1


def _tallies(
    load_day,
    order_day,
    months: int,
    *,
    is_order: bool,
) -> list:
    """The per-row counters of one side, in the column order of the report."""
    late = F.coalesce(load_day > F.add_months(order_day, months), F.lit(False))
    one, zero = F.lit(1), F.lit(0)
    return [
        load_day.alias("load_day"),
        (one if is_order else zero).alias("order_rows"),
        (F.when(late, one).otherwise(zero) if is_order else zero).alias("late_order_rows"),
        (zero if is_order else one).alias("line_rows"),
        (zero if is_order else F.when(late, one).otherwise(zero)).alias("late_line_rows"),
        (zero if is_order else F.when(order_day.isNull(), one).otherwise(zero)).alias(
            "lines_without_order"
        ),
        F.when(late, F.datediff(load_day, order_day)).alias("days_late"),
    ]


def late_extracts(
    orders: DataFrame, lines: DataFrame, months: int = LATE_AFTER_MONTHS
) -> DataFrame:
    """Per load day: order and line rows loaded, and how many of them late.

    A row is late when its load day is after its order day plus ``months``
    calendar months (``add_months``; 31 January plus one month is
    28 or 29 February). Every extract row counts, repeats included, since
    the report watches what was delivered. A line takes the earliest order
    date on file for its order id; lines whose order is not on file are
    never late and are counted in ``lines_without_order``.
    ``max_days_late`` is the longest gap in days between order day and load
    day among the day's late rows, null when none is late.
    """
    order_days = orders.groupBy("orderid").agg(
        F.min(calendar_date("orderdate")).alias("order_day")
    )
    order_rows = orders.select(
        *_tallies(calendar_date("loadedat"), calendar_date("orderdate"), months, is_order=True)
    )
    line_rows = (
        lines.select("orderid", calendar_date("loadedat").alias("load_day"))
        .join(order_days, "orderid", "left")
        .select(*_tallies(F.col("load_day"), F.col("order_day"), months, is_order=False))
    )
    counters = ["order_rows", "late_order_rows", "line_rows", "late_line_rows", "lines_without_order"]
    return (
        order_rows.unionByName(line_rows)
        .groupBy("load_day")
        .agg(
            *[F.sum(c).cast("bigint").alias(c) for c in counters],
            F.max("days_late").alias("max_days_late"),
        )
    )
