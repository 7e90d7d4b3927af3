"""Typed staging of raw extracts and conversion to declared target types.

Raw money values arrive as doubles and dates as timestamps. Staging turns them
into exact decimals and calendar dates, one output row per raw row, so every
report downstream sums exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.functions import calendar_date, fraction, line_amount, money

ORDER_COLUMNS = [
    "orderid",
    "customerid",
    "employeeid",
    "orderdate",
    "requireddate",
    "shippeddate",
    "shipvia",
    "freight",
    "shipname",
    "shipaddress",
    "shipcity",
    "shipregion",
    "shippostalcode",
    "shipcountry",
]


def conform_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows with calendar dates and exact freight; all rows kept."""
    return orders.select(
        "orderid",
        "customerid",
        "employeeid",
        calendar_date("orderdate").alias("orderdate"),
        calendar_date("requireddate").alias("requireddate"),
        calendar_date("shippeddate").alias("shippeddate"),
        "shipvia",
        money("freight").alias("freight"),
        "shipname",
        "shipaddress",
        "shipcity",
        "shipregion",
        "shippostalcode",
        "shipcountry",
        "loadedat",
    )


def conform_order_lines(lines: DataFrame) -> DataFrame:
    """Raw order lines with exact price and discount plus the line amount."""
    return lines.select(
        "orderid",
        "productid",
        money("unitprice").alias("unitprice"),
        "quantity",
        fraction("discount").alias("discount"),
        "loadedat",
        line_amount().alias("amount"),
    )


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to a target schema by name and convert their types.

    Columns come out in the target's order. Integer flags become booleans
    (0 is false, any other value true, null stays null); other columns are
    cast to the declared type. A target column missing from ``df`` is an
    error, never a silent null.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"columns missing for the target schema: {missing}")
    source_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        source = F.col(present[field.name.lower()])
        source_type = source_types[field.name.lower()]
        if isinstance(field.dataType, T.BooleanType) and isinstance(
            source_type, T.IntegralType
        ):
            converted = source != F.lit(0)
        else:
            converted = source.cast(field.dataType)
        out.append(converted.alias(field.name))
    return df.select(*out)
