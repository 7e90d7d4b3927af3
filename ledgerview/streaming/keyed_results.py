"""Keyed results kept current from a stream of extract files.

Each job is a Structured Streaming query over a folder (or glob) of extract
files. A keyed aggregation holds the running result per key in the state
store; in update mode every micro-batch emits the keys it changed with their
new, absolute values, and ``foreachBatch`` appends those rows as a change
set of a keyed change-log table (see ``sinks.keyed.ChangeLogTable``), so a
micro-batch costs writing its changed keys, not rewriting the table.

Exactly-once results come from two guards. The query's checkpoint records
offsets and state, so a restart resumes where the last batch ended; and each
committed change set is tagged with its batch id, so a batch that is replayed
after a stop between the table write and the checkpoint commit finds its
change set already in place and is skipped. Since the upserted values are
absolute, replaying them would not change the table anyway.

For large key counts run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerview.functions import in_year, line_amount
from ledgerview.operators.joins import bounded_broadcast
from ledgerview.plans.reports import DEFAULT_YEAR, order_copies
from ledgerview.schemas import AMOUNT, RAW_SCHEMAS
from ledgerview.session import checkpoint_root
from ledgerview.sinks.keyed import ChangeLogTable

_BATCH = "batch-"


def read_extract_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the extract files at ``source``, with the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _applied_through(table: ChangeLogTable) -> int:
    tag = table.last_tag()
    if tag is None or not tag.startswith(_BATCH):
        return -1
    return int(tag[len(_BATCH):])


def upsert_each_batch(
    updates: DataFrame,
    table_path: str,
    key: list[str],
    checkpoint: str,
    schema: T.StructType,
    order_by: list[str] | None = None,
) -> StreamingQuery:
    """Start a query that upserts every micro-batch of ``updates`` by ``key``."""
    writer = batch_writer(updates.sparkSession, table_path, schema, key, order_by)
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )


def batch_writer(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    key: list[str],
    order_by: list[str] | None = None,
):
    """The ``foreachBatch`` function: append a micro-batch once per batch id.

    A batch id at or below the last one recorded in the table is a replay
    and is skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = ChangeLogTable(spark, table_path, schema, key, order_by or [])
        if batch_id <= _applied_through(table):
            return
        # Rows of a keyed aggregation in update mode: each key at most once.
        table.apply(batch, f"{_BATCH}{batch_id:012d}", null_keys="drop", one_row_per_key=True)

    return write


def _run(
    query: StreamingQuery,
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    key: list[str],
    order_by: list[str] | None = None,
) -> DataFrame:
    query.awaitTermination()
    return ChangeLogTable(spark, table_path, schema, key, order_by or []).read()


def stream_order_subtotals(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order subtotals over all streamed order lines, kept per order id."""
    lines = read_extract_stream(spark, source, "orderdetails", max_files_per_trigger)
    totals = lines.groupBy("orderid").agg(F.sum(line_amount()).cast(AMOUNT).alias("subtotal"))
    schema = T.StructType(
        [T.StructField("orderid", T.LongType()), T.StructField("subtotal", AMOUNT)]
    )
    query = upsert_each_batch(totals, f"{out}/table", ["orderid"], f"{out}/checkpoint", schema)
    return _run(query, spark, f"{out}/table", schema, ["orderid"])


def _latest_stream(
    rows: DataFrame, key: list[str], order_by: list[str]
) -> DataFrame:
    rest = [c for c in rows.columns if c not in key and c not in order_by]
    chosen = rows.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("chosen")
    )
    return chosen.select(
        *[F.col(c) if c in key else F.col(f"chosen.{c}").alias(c) for c in rows.columns]
    )


def stream_current_order_lines(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current order lines: per (order, product) the latest load wins.

    Ties on load time go to the highest price, then quantity, then discount;
    a line arriving after a newer one of its key never replaces it.
    """
    lines = read_extract_stream(spark, source, "orderdetails", max_files_per_trigger)
    key = ["orderid", "productid"]
    order_by = ["loadedat", "unitprice", "quantity", "discount"]
    current = _latest_stream(lines.where(F.col("productid").isNotNull()), key, order_by)
    schema = RAW_SCHEMAS["orderdetails"]
    query = upsert_each_batch(
        current, f"{out}/table", key, f"{out}/checkpoint", schema, order_by
    )
    return _run(query, spark, f"{out}/table", schema, key, order_by)


def stream_orders_upsert(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders keyed on order id, each holding its most recently loaded row."""
    orders = read_extract_stream(spark, source, "customer_orders", max_files_per_trigger)
    current = _latest_stream(orders, ["orderid"], ["loadedat"])
    schema = RAW_SCHEMAS["customer_orders"]
    query = upsert_each_batch(
        current, f"{out}/table", ["orderid"], f"{out}/checkpoint", schema, ["loadedat"]
    )
    return _run(query, spark, f"{out}/table", schema, ["orderid"], ["loadedat"])


def stream_sales_by_category(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    out: str,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sales per category and product of orders placed in ``year``, from streamed lines.

    Lines are joined to static tables: the order rows dated in ``year``
    (counted per order, so repeated order rows weight the line), products and
    categories. The static sides are prepared once; the catalogue is
    broadcast when proven small.
    """
    lines = read_extract_stream(spark, source, "orderdetails", max_files_per_trigger)
    # The static sides are computed once and checkpointed to the shared
    # checkpoint folder, instead of being recomputed for every micro-batch.
    checkpoint_root(spark)
    copies = order_copies(orders, in_year("orderdate", year)).checkpoint(eager=True)
    product = products.select("productid", "productname", "categoryid")
    names = categories.select("categoryid", "categoryname")
    catalogue = product.join(bounded_broadcast(names), "categoryid").checkpoint(eager=True)
    weighted = (
        lines.select("orderid", "productid", line_amount().alias("amount"))
        .join(copies, "orderid")
        .join(bounded_broadcast(catalogue), "productid")
    )
    sales = weighted.groupBy("categoryid", "categoryname", "productname").agg(
        F.sum(F.col("amount") * F.col("copies")).cast(AMOUNT).alias("productsales")
    )
    schema = T.StructType(
        [
            T.StructField("categoryid", T.LongType()),
            T.StructField("categoryname", T.StringType()),
            T.StructField("productname", T.StringType()),
            T.StructField("productsales", AMOUNT),
        ]
    )
    query = upsert_each_batch(
        sales, f"{out}/table", ["categoryid", "productname"], f"{out}/checkpoint", schema
    )
    return _run(query, spark, f"{out}/table", schema, ["categoryid", "productname"]).select(
        "categoryid", "categoryname", "productname", "productsales"
    )


__all__ = [
    "batch_writer",
    "read_extract_stream",
    "stream_current_order_lines",
    "stream_order_subtotals",
    "stream_orders_upsert",
    "stream_sales_by_category",
    "upsert_each_batch",
]
