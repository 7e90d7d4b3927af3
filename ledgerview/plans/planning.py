"""Figures for planning: sales forecasts, and sales divided among regions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.functions import line_amount, sum_amount
from ledgerview.operators.joins import join_lookup
from ledgerview.operators.latest import current_orders
from ledgerview.plans.trends import sales_by_employee_year
from ledgerview.schemas import AMOUNT
from ledgerview.session import checkpoint_root

FORECAST_MONTHS = 3


def monthly_category_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category id and calendar month of the order."""
    amounts = join_lookup(
        lines.select("orderid", "productid", line_amount().alias("amount")),
        products.select("productid", "categoryid"),
        "productid",
    )
    months = current_orders(orders.select("orderid", "loadedat", "orderdate")).select(
        "orderid", F.trunc(F.col("orderdate").cast("date"), "month").alias("month")
    )
    return (
        amounts.groupBy("orderid", "categoryid")
        .agg(F.sum("amount").alias("amount"))
        .join(months, "orderid")
        .groupBy("categoryid", "month")
        .agg(sum_amount("amount").alias("sales"))
    )


def category_sales_forecast(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, as_of: dt.date = dt.date(1998, 10, 1)
) -> DataFrame:
    """Forecast and actual sales of every category in the three months from ``as_of`` on.

    A forecast is the category's daily sales over the twelve months before, times the days of
    the month, times the season: how far the same month lay above or below the average of
    all earlier months, for the company as a whole. Half of that is taken to be chance.
    Only orders placed before ``as_of`` count. A category without earlier sales gets 0.
    """
    checkpoint_root(lines.sparkSession)
    # One row per category and month, used several times below.
    monthly = monthly_category_sales(lines, orders, products).checkpoint()
    start = F.lit(as_of)
    days = F.dayofmonth(F.last_day("month"))
    history = monthly.where(F.col("month") < start)
    company = history.groupBy("month").agg(F.sum("sales").cast("double").alias("sales")).select("month", "sales", days.alias("days"))
    average = company.select(F.sum("sales") / F.sum("days")).scalar()
    season = company.groupBy(F.month("month").alias("number")).agg(
        (F.sum("sales") / F.sum("days") / F.nullif(average, F.lit(0.0))).alias("season")
    )
    known_days = F.datediff(start, F.greatest(F.add_months(start, -12), company.select(F.min("month")).scalar()))
    level = (
        history.where(F.col("month") >= F.add_months(start, -12))
        .groupBy("categoryid")
        .agg((F.sum("sales").cast("double") / F.first(known_days)).alias("daily"))
    )
    months = F.sequence(start, F.add_months(start, FORECAST_MONTHS - 1), F.expr("interval 1 month"))
    expected = F.col("daily") * days * (1 + F.coalesce("season", F.lit(1.0))) / 2
    return (
        categories.select("categoryid", F.explode(months).alias("month"))
        .join(F.broadcast(season), F.month("month") == F.col("number"), "left")  # twelve rows
        .join(level, "categoryid", "left")
        .join(monthly, ["categoryid", "month"], "left")
        .select(
            "categoryid",
            "month",
            F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast"),
            F.coalesce("sales", F.lit(0)).cast(AMOUNT).alias("actual"),
        )
    )


def regional_sales_allocation(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    shippers: DataFrame,
    employee_territories: DataFrame,
    territories: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Invoiced sales per region and order year, divided by the territories that each salesperson covers.

    The shares of one salesperson add up to all of that person's sales, so the regions of a year add
    up to the company's total. Sales of people who cover no territory on file have no region.
    """
    per_employee = sales_by_employee_year(lines, orders, customers, employees, products, shippers)
    covered = (
        join_lookup(employee_territories.distinct(), territories.select("territoryid", "regionid"), "territoryid")
        .groupBy("employeeid", "regionid")
        .agg(F.count("*").alias("n"))
    )
    all_covered = covered.groupBy("employeeid").agg(F.sum("n").alias("n_all"))
    shares = covered.join(all_covered, "employeeid").select("employeeid", "regionid", (F.col("n") / F.col("n_all")).alias("share"))
    by_region = (
        join_lookup(per_employee, shares, "employeeid", "left")
        .groupBy("regionid", "year")
        .agg(
            F.count_distinct("employeeid").alias("employees"),
            F.sum(F.col("sales").cast("double") * F.coalesce("share", F.lit(1.0))).alias("sales"),
        )
    )
    names = regions.select("regionid", F.trim("regiondescription").alias("region"))
    return join_lookup(by_region.withColumn("regionid", F.col("regionid").cast("bigint")), names, "regionid", "left").select(
        "regionid", "region", "year", "employees", "sales"
    )
