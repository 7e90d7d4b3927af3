"""Order rows and order lines staged together, bucketed by order id.

Most reports join order lines to order rows on the order id or aggregate
lines per order. Written once as bucketed tables with the same bucket count,
both sides arrive partitioned by order id, so those joins and aggregations
run without shuffling the largest table again for every report.

Reports with an order id are stored in the same buckets, so later reports and
the serving tables take them up without a shuffle.

Bucketed tables are registered in the session catalog (bucketing is a
catalog property) under names unique to the run and dropped from it at the end;
the files of the staged copies, written by this run, are removed.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerview.operators.joins import estimated_bytes
from ledgerview.sources.files import COMPRESSION, create_empty, exists, remove_own_folder

# Aim for buckets of about this size. A stored line takes some 12 bytes, but its row in the
# invoices has 26 columns, and one task sorts all such rows of a bucket.
BUCKET_BYTES = 4 << 20
# Spark allows at most 100,000 buckets; this is the largest power of two below.
MAX_BUCKETS = 1 << 16
# An empty file of this name and the number of buckets marks a folder; readers skip it.
_MARK = "_buckets-"
_AUTO_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def bucket_count(size: int) -> int:
    """A power of two giving buckets of roughly ``BUCKET_BYTES`` for so many bytes of lines.

    At least 8; beyond ``MAX_BUCKETS`` the buckets grow instead.
    """
    wanted = max(8, size // BUCKET_BYTES)
    return min(1 << (int(wanted) - 1).bit_length(), MAX_BUCKETS)


class OrderBuckets:
    """Parquet folders whose rows are dealt to the same buckets by order id.

    Catalog tables under names of their own tell Spark about the buckets, so it joins and
    groups their rows by order id where they lie.
    """

    def __init__(self, spark: SparkSession, count: int):
        self.spark = spark
        self.count = count
        self.names: list[str] = []

    def _new_name(self) -> str:
        name = f"ledgerview_staged_{uuid.uuid4().hex}"
        self.names.append(name)
        return name

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, one file a bucket; rows that already lie in such buckets are not shuffled."""
        (
            df.repartition(self.count, "orderid")
            .write.bucketBy(self.count, "orderid")
            .sortBy("orderid")
            .option("path", path)
            .option("compression", COMPRESSION)
            .saveAsTable(self._new_name())
        )
        create_empty(self.spark, f"{path}/{_MARK}{self.count}")

    def read(self, path: str) -> DataFrame:
        """The rows of a folder, by its buckets if it was written in as many."""
        rows = self.spark.read.parquet(path)
        if not exists(self.spark, f"{path}/{_MARK}{self.count}"):
            return rows
        name = self._new_name()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (orderid) SORTED BY (orderid)"
            f" INTO {self.count} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(name)


@contextmanager
def order_buckets(spark: SparkSession, lines: DataFrame):
    """Yield the :class:`OrderBuckets` for so many order lines; their catalog tables are dropped at the end.

    Meanwhile Spark reads every bucketed table by its buckets, also where only the
    written result needs them.
    """
    buckets = OrderBuckets(spark, bucket_count(estimated_bytes(lines)))
    before = spark.conf.get(_AUTO_SCAN)
    spark.conf.set(_AUTO_SCAN, "false")
    try:
        yield buckets
    finally:
        spark.conf.set(_AUTO_SCAN, before)
        for name in buckets.names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def staged_by_order(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    folder: str,
    stage: bool = True,
    buckets: OrderBuckets | None = None,
    columns: dict[str, tuple[str, ...]] | None = None,
):
    """Yield ``tables`` with orders and lines replaced by copies in buckets, one file each.

    ``columns`` names those to copy of a table, where not all are needed. With
    ``stage=False`` the tables are yielded unchanged.
    """
    if not stage:
        yield tables
        return
    if buckets is None:
        with order_buckets(spark, tables["orderdetails"]) as own:
            with staged_by_order(spark, tables, folder, stage, own, columns) as staged:
                yield staged
        return
    suffix = uuid.uuid4().hex[:12]
    paths = {key: f"{folder.rstrip('/')}/{key}-{suffix}" for key in ("orderdetails", "customer_orders")}
    try:
        for key, path in paths.items():
            buckets.write(tables[key].select(*(columns or {}).get(key, ("*",))), path)
        yield tables | {key: buckets.read(path) for key, path in paths.items()}
    finally:
        for path in paths.values():
            remove_own_folder(spark, path)


@contextmanager
def stored_meanwhile(df: DataFrame, folder: str):
    """Yield the rows of ``df`` from files below ``folder``, for several readers; they are removed at the end."""
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        df.write.option("compression", COMPRESSION).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)
