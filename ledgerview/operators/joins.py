"""Joins to lookup tables with a checked broadcast.

A lookup side is broadcast only after a probe has proven that it holds at most
``max_rows`` rows; beyond that bound the join stays a shuffle join, where
adaptive execution splits skewed partitions (one product or one customer may
own a large share of the fact rows).

The probe is cheap at any size. A lookup whose files Spark estimates above
``PROBE_MAX_BYTES`` is not small and is never scanned; below it, the probe
is ``limit(n + 1).count()``, whose tasks each stop after ``n + 1`` rows and
together read no more than those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows, after projection to the join columns) that is
# shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000

# The same for a lookup of an id and a short name, some 100 bytes a row in memory.
NAME_BROADCAST_ROWS = 2_000_000

# Lookups estimated above this size (from file sizes) are not probed at all.
PROBE_MAX_BYTES = 128 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df`` from file sizes, after pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` is small in bytes and has no more than ``max_rows`` rows now.

    Every call looks anew, because files may have grown since the last one.
    """
    return estimated_bytes(df) <= PROBE_MAX_BYTES and df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``df`` marked for broadcast if it is proven small, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup if small."""
    return fact.join(bounded_broadcast(lookup, max_rows), on, how)


def dealt_by(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt by ``column`` to all shuffle partitions, for a join or grouping on it.

    Adaptive execution merges small partitions, and compressed rows look small, until one
    task holds many of them unpacked. It leaves these partitions as they are, and with them
    those of the table they are joined to.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)
