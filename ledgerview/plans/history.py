"""What became of orders and customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.operators.latest import current_orders


def order_history(orders: DataFrame) -> DataFrame:
    """Every state of each order, with the span in which it was the latest known.

    Extracts that repeat the state before them add nothing. ``valid_to`` is null for
    the current state. One shuffle and one sort by order serve both window steps.
    """
    columns = [c for c in orders.columns if c not in ("orderid", "loadedat")]
    state = F.struct(*columns)
    by_load = Window.partitionBy("orderid").orderBy("loadedat")
    states = orders.withColumn("is_new", ~state.eqNullSafe(F.lag(state).over(by_load))).where("is_new")
    return states.select(
        "orderid",
        F.row_number().over(by_load).alias("state_number"),
        F.col("loadedat").alias("valid_from"),
        F.lead("loadedat").over(by_load).alias("valid_to"),
        *columns,
    )


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of customers who order again, by quarter of their first order and each since.

    Counts the current orders of customers on file. Quarters without orders of a
    cohort are there with 0, up to the latest quarter in which anybody ordered.
    """
    known = current_orders(orders.select("orderid", "loadedat", "customerid", "orderdate")).join(
        customers.select("customerid"), "customerid", "left_semi"
    )
    quarter = F.trunc(F.col("orderdate").cast("date"), "quarter")
    active = (
        known.groupBy("customerid")
        .agg(F.collect_set(quarter).alias("quarters"))
        .select(F.array_min("quarters").alias("cohort_start"), F.explode("quarters").alias("quarter"))
        .groupBy("cohort_start", "quarter")
        .count()
    )
    # From here on there is at most one row per quarter of the calendar.
    cohorts = (
        active.groupBy("cohort_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("quarter", "count"))).alias("active"),
            F.max("quarter").alias("last"),
        )
        .withColumn("last", F.max("last").over(Window.partitionBy()))
    )
    quarters = F.sequence("cohort_start", "last", F.expr("interval 3 months"))
    return (
        cohorts.select("cohort_start", "active", F.posexplode(quarters).alias("quarters_later", "quarter"))
        .select(
            "cohort_start",
            "quarters_later",
            F.try_element_at("active", F.col("cohort_start")).alias("cohort_customers"),
            F.coalesce(F.try_element_at("active", F.col("quarter")), F.lit(0)).alias("active_customers"),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))
    )
