"""Integrity checks over the raw tables and quarantine of unusable lines.

All reference checks of a table share one scan: references are resolved by
outer joins to the distinct keys of the referenced tables (broadcast when
proven small) and the flags are summed in one aggregate. Repeated keys take
one more grouped scan. The per-table results are unpivoted into
(table_name, check_name, failing_rows) rows and run as one Spark job. Matching is exact:
case and blanks count and null never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most


def _hit(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-null keys of ``df`` with a marker column ``alias``."""
    return (
        df.select(F.col(key).alias(alias))
        .where(F.col(alias).isNotNull())
        .distinct()
        .withColumn(f"{alias}_hit", F.lit(True))
    )


def _mark(fact: DataFrame, column: str, source: DataFrame, key: str, alias: str) -> DataFrame:
    """``fact`` with ``<alias>_hit`` true where ``column`` matches ``source.key``.

    The distinct keys are broadcast when the key column is proven small. A
    distinct set is never larger than the rows it comes from, so the probe
    reads the plain column, which stops early, rather than computing the
    distinct set an extra time.
    """
    keys = _hit(source, key, alias)
    if has_at_most(source.select(key), DEFAULT_BROADCAST_ROWS):
        keys = F.broadcast(keys)
    return fact.join(keys, fact[column] == keys[alias], "left").drop(alias)


def _count_when(condition) -> F.Column:
    return F.count(F.when(condition, F.lit(1)))


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-null key occurs in more than one row, as one count."""
    per_key = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias(
            "repeated_key"
        )
    )


def _unpivot(one_row: DataFrame, table: str) -> DataFrame:
    checks = one_row.columns
    return one_row.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("check_name"),
                        F.col(c).cast("bigint").alias("failing_rows"),
                    )
                    for c in checks
                ]
            )
        ).alias("check"),
    ).select("table_name", "check.check_name", "check.failing_rows")


def validate_inputs(
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
) -> DataFrame:
    """Counts of null, repeated and dangling keys per table and check.

    Every check yields a row, zero counts included; counts are raw rows,
    repeats included. Reference checks treat a null reference as failing,
    except the optional manager of an employee.
    """
    product_refs = products.select("categoryid", "supplierid", "unitprice")
    product_refs = _mark(product_refs, "categoryid", categories, "categoryid", "cat")
    product_refs = _mark(product_refs, "supplierid", suppliers, "supplierid", "sup")
    product_flags = product_refs.agg(
        _count_when(F.col("cat_hit").isNull()).alias("unknown_category"),
        _count_when(F.col("sup_hit").isNull()).alias("unknown_supplier"),
        _count_when(F.col("unitprice").isNull()).alias("null_price"),
    )

    order_refs = orders.select("customerid", "employeeid", "shipvia")
    order_refs = _mark(order_refs, "customerid", customers, "customerid", "cus")
    order_refs = _mark(order_refs, "employeeid", employees, "employeeid", "emp")
    order_refs = _mark(order_refs, "shipvia", shippers, "shipperid", "shp")
    order_flags = order_refs.agg(
        _count_when(F.col("cus_hit").isNull()).alias("unknown_customer"),
        _count_when(F.col("emp_hit").isNull()).alias("unknown_employee"),
        _count_when(F.col("shp_hit").isNull()).alias("unknown_shipper"),
    )

    line_refs = lines.select("orderid", "productid", "unitprice", "quantity", "discount")
    line_refs = _mark(line_refs, "orderid", orders, "orderid", "ord")
    line_refs = _mark(line_refs, "productid", products, "productid", "prd")
    line_flags = line_refs.agg(
        _count_when(F.col("ord_hit").isNull()).alias("unknown_order"),
        _count_when(F.col("prd_hit").isNull()).alias("unknown_product"),
        _count_when(
            F.col("unitprice").isNull()
            | F.col("quantity").isNull()
            | F.col("discount").isNull()
        ).alias("null_amount_input"),
    )

    manager_refs = _mark(employees.select("reportsto"), "reportsto", employees, "employeeid", "mgr")
    manager_flags = manager_refs.agg(
        _count_when(F.col("reportsto").isNotNull() & F.col("mgr_hit").isNull()).alias(
            "unknown_manager"
        )
    )

    parts = [
        _unpivot(_repeated_rows(customers, ["customerid"]), "customers"),
        _unpivot(product_flags, "products"),
        _unpivot(_repeated_rows(orders, ["orderid"]), "customer_orders"),
        _unpivot(order_flags, "customer_orders"),
        _unpivot(line_flags, "orderdetails"),
        _unpivot(_repeated_rows(lines, ["orderid", "productid"]), "orderdetails"),
        _unpivot(manager_flags, "employees"),
    ]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REASONS = ("null_product", "unknown_product", "unknown_order", "null_amount")


def flag_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Order lines with ``reason``: the first rule they fail, or null.

    Rules in order: null product id, product not on file, order not on file,
    null price, quantity or discount.
    """
    marked = _mark(lines, "productid", products, "productid", "prd")
    marked = _mark(marked, "orderid", orders, "orderid", "ord")
    reason = (
        F.when(F.col("productid").isNull(), F.lit("null_product"))
        .when(F.col("prd_hit").isNull(), F.lit("unknown_product"))
        .when(F.col("ord_hit").isNull(), F.lit("unknown_order"))
        .when(
            F.col("unitprice").isNull()
            | F.col("quantity").isNull()
            | F.col("discount").isNull(),
            F.lit("null_amount"),
        )
    )
    return marked.select(*lines.columns, reason.alias("reason"))


def split_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with reason, remaining lines unchanged).

    Together the two outputs are exactly the input rows.
    """
    flagged = flag_order_lines(lines, orders, products)
    quarantined = flagged.where(F.col("reason").isNotNull())
    remaining = flagged.where(F.col("reason").isNull()).select(*lines.columns)
    return quarantined, remaining


def store_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Store both parts of :func:`split_order_lines` below ``folder`` in one write; return them.

    The folder is partitioned by ``usable``, so reading one part skips the other.
    """
    flagged = flag_order_lines(lines, orders, products)
    stored = flagged.withColumn("usable", F.col("reason").isNull())
    stored.write.partitionBy("usable").parquet(folder)
    both = lines.sparkSession.read.schema(stored.schema).parquet(folder)
    return (
        both.where(~F.col("usable")).select(*flagged.columns),
        both.where("usable").select(*lines.columns),
    )
