"""Customers that are registered several times, as one account each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.functions import line_amount, sum_amount
from ledgerview.operators.latest import current_order_lines, current_orders
from ledgerview.schemas import AMOUNT


def cleaned(name: str) -> Column:
    """Text without outer blanks and without regard to case."""
    return F.lower(F.trim(name))


def account_members(customers: DataFrame) -> DataFrame:
    """One row per account: its smallest customer id, that customer's name and all ids.

    Customers with the same company, contact and city are one account. A customer that
    lacks one of them is an account of its own.
    """
    same = [cleaned(c) for c in ("companyname", "contactname", "city")]
    complete = F.concat(*same).isNotNull()
    return (
        customers.groupBy(
            *(F.when(complete, c).alias(f"key_{i}") for i, c in enumerate(same)),
            F.when(~complete, F.col("customerid")).alias("own_id"),
        )
        .agg(
            F.min(F.struct("customerid", "companyname")).alias("first"),
            F.array_sort(F.collect_list("customerid")).alias("customer_ids"),
        )
        .select(F.col("first.customerid").alias("account_id"), F.col("first.companyname").alias("companyname"), "customer_ids")
    )


def customer_accounts(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every account with its customer ids, its current orders and their goods value.

    An order belongs to the customer with exactly its customer id, else to the one whose id
    is the same but for case and outer blanks. Orders are summed per written id
    before they meet the customers, so a large account is a single row by then.
    """
    goods = current_order_lines(lines).groupBy("orderid").agg(F.sum(line_amount()).alias("goods"))
    per_id = (
        current_orders(orders.select("orderid", "loadedat", "customerid"))
        .join(goods, "orderid", "left")
        .groupBy("customerid")
        .agg(F.count("*").alias("orders"), F.sum("goods").alias("sales"))
        .where("customerid is not null")
    )
    accounts = account_members(customers)
    members = accounts.select("account_id", F.explode("customer_ids").alias("customerid"))
    written = members.groupBy(cleaned("customerid").alias("cleaned_id")).agg(
        F.min_by("account_id", "customerid").alias("cleaned_account")
    )
    credited = (
        per_id.withColumn("cleaned_id", cleaned("customerid"))
        .join(members, "customerid", "left")
        .join(written, "cleaned_id", "left")
        .groupBy(F.coalesce("account_id", "cleaned_account").alias("account_id"))
        .agg(F.sum("orders").alias("orders"), sum_amount("sales").alias("sales"))
    )
    return accounts.join(credited, "account_id", "left").select(
        "account_id",
        "companyname",
        "customer_ids",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("sales").cast(AMOUNT).alias("sales"),
    )
