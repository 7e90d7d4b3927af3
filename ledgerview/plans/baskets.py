"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.operators.joins import join_lookup

# Products of one order that are paired in one go.
BLOCK_PRODUCTS = 200


def products_bought_together(
    lines: DataFrame, products: DataFrame, min_orders: int = 2, block_products: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with their lift.

    The lift tells how much more often two products share an order than they would by
    chance. A line counts if its product is on file; repeated lines count once.

    Very large orders are dealt into blocks of products, and every pair of blocks is
    paired off in a row of its own, so no order is cut short and none ties up a task.
    Pairs are counted map-side first, which keeps best sellers from flooding one task.
    """
    baskets = (
        join_lookup(lines.select("orderid", "productid"), products.select("productid"), "productid", "left_semi")
        .repartition("orderid")
        .distinct()
    )
    blocks = F.ceil(F.count("*").over(Window.partitionBy("orderid")) / block_products).cast("int")
    own = F.pmod(F.xxhash64("productid"), F.col("blocks")).cast("int")
    cells = (
        baskets.withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("orderid", "productid", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .repartition("orderid", "low", "high")  # the blocks of a large order go to different tasks
        .groupBy("orderid", "low", "high")
        .agg(F.collect_list(F.struct("productid", "own")).alias("items"))
        .where(F.size("items") > 1)
    )
    pairs = (
        cells.select("low", "high", "items", F.explode("items").alias("a"))
        # In a cell of two blocks only products of different blocks meet.
        .select(
            F.col("a.productid").alias("product_a"),
            F.explode(
                F.filter(
                    "items",
                    lambda b: (b["productid"] > F.col("a.productid"))
                    & ((F.col("low") == F.col("high")) | (b["own"] != F.col("a.own"))),
                )
            ).alias("b"),
        )
        .groupBy("product_a", F.col("b.productid").alias("product_b"))
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    held = baskets.groupBy("productid").agg(F.count("*").alias("orders"))
    named = held.join(products.select("productid", "productname"), "productid")
    for side in ("a", "b"):
        known = named.select(
            F.col("productid").alias(f"product_{side}"),
            F.col("productname").alias(f"productname_{side}"),
            F.col("orders").alias(f"orders_{side}"),
        )
        pairs = pairs.join(known, f"product_{side}")
    n_baskets = baskets.select(F.count_distinct("orderid")).scalar()
    lift = F.col("orders_together") * n_baskets / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select(
        "product_a",
        "product_b",
        "productname_a",
        "productname_b",
        "orders_together",
        "orders_a",
        "orders_b",
        lift.cast("double").alias("lift"),
    )
