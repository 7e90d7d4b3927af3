"""Latest row per key from repeated extracts.

Extracts deliver the same order or order line several times: exact repeats,
rows first loaded open and later with a ship date, and corrected lines. The
current state of a key is its row with the greatest load time, with declared
tie-breaks.

The choice is one aggregation, ``max(struct(load time, tie-breaks, rest))``
per key. Struct comparison is field by field with nulls lowest, and the
maximum is combined map-side before the shuffle, so a key repeated a million
times costs one partial row per task rather than a sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """One row per key: the row that is greatest by ``order_by``, then all columns.

    Ordering compares ``order_by`` first (nulls lowest), then the remaining
    columns, so the choice is deterministic even among rows that tie on
    ``order_by``. Columns come back unchanged and in their original order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c) for c in order_by + rest]).alias("chosen")
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("chosen"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"chosen.{c}").alias(c) for c in df.columns]
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """The most recently loaded row of each order id."""
    return latest_per_key(orders, ["orderid"], ["loadedat"])


def current_order_lines(lines: DataFrame) -> DataFrame:
    """Current state of each (order, product) line; latest load wins.

    Among rows with the greatest load time the highest price, then quantity,
    then discount wins. Lines without a product id are left out.
    """
    return latest_per_key(
        lines.where(F.col("productid").isNotNull()),
        ["orderid", "productid"],
        ["loadedat", "unitprice", "quantity", "discount"],
    )
