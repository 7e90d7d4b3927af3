"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest reachable id) of every id in the links ``a``, ``b``.

    Rounds of two steps: every id's larger neighbours are linked to its smallest
    neighbour, then every id's smaller neighbours are. The links end as stars around
    the smallest ids, after about log2(size) rounds. Each round is kept in the
    checkpoint folder, so a lost executor costs no earlier round. A row that
    links an id to itself yields a component of one; rows with a null are left out.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a is not null and b is not null")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.join(smallest, "a").where("b >= a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        smallest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(smallest, "a").select(F.explode(F.array(F.struct(F.col("a").alias("id"), "low"), F.struct(F.col("b").alias("id"), "low"))).alias("e"))
        edges = down.select(F.col("e.id").alias("a"), F.col("e.low").alias("b")).distinct().checkpoint()
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
