"""Inventory lists over the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.joins import join_lookup


def products_to_reorder(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Active products whose stock and units on order no longer cover the reorder level.

    A product is listed when it is active (``discontinued`` equal to 0) and
    ``unitsinstock + unitsonorder <= reorderlevel``; ``shortfall`` is the
    reorder level less those units (0 when they just reach it). Products
    with an unknown stock, on-order or reorder figure are not listed, since
    nothing can be said about them. Category and supplier names are looked
    up by id and stay null when the id is not on file.
    """
    units = F.col("unitsinstock") + F.col("unitsonorder")
    low = products.where(
        (F.col("discontinued") == 0) & (units <= F.col("reorderlevel"))
    ).select(
        "productid",
        "productname",
        "categoryid",
        "supplierid",
        "unitsinstock",
        "unitsonorder",
        "reorderlevel",
        (F.col("reorderlevel") - units).alias("shortfall"),
    )
    names = categories.select("categoryid", "categoryname")
    firms = suppliers.select("supplierid", F.col("companyname").alias("suppliername"))
    named = join_lookup(join_lookup(low, names, "categoryid", how="left"), firms, "supplierid", how="left")
    return named.select(
        "productid",
        "productname",
        "categoryname",
        "suppliername",
        "unitsinstock",
        "unitsonorder",
        "reorderlevel",
        "shortfall",
    )
