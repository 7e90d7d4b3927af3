"""The report job: compute every report once and publish it to both sinks.

For each report, in dependency order:

1. compute it (reports built on other reports read those reports' stored
   warehouse snapshots instead of recomputing them),
2. commit it as the warehouse table's next snapshot,
3. convert the stored rows to the serving types, drop and count rows with a
   null serving key, keep one row per key (line reports: highest unit price,
   then quantity, then discount) and upsert them into the serving table.

Every committed snapshot is tagged with the run id, and the run itself is
recorded as started and finished. A run that stopped part way is completed by
:func:`resume_publish`: steps whose table already holds a snapshot of the run
are skipped, and a write that stopped inside a table left only an
uncommitted folder, which is ignored and written afresh. Upserts are
idempotent, so the finished state equals one uninterrupted run.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.operators.conform import conform_to_schema
from ledgerview.operators.joins import dealt_by
from ledgerview.plans import reports
from ledgerview.schemas import AMOUNT
from ledgerview.sinks.keyed import CHANGES, null_key, upsert
from ledgerview.sinks.serving import (
    SPECS_BY_REPORT,
    ServingSpec,
    create_serving_tables,
    serving_specs,
    serving_table,
    warehouse_table,
)
from ledgerview.sinks.snapshots import Snapshot, SnapshotTable
from ledgerview.sinks.staging import OrderBuckets, order_buckets, staged_by_order, stored_meanwhile
from ledgerview.sources.files import create_empty, list_children

Tables = dict[str, DataFrame]
Builder = Callable[[Tables, dict[str, DataFrame]], DataFrame]

REPORT_INPUTS = (
    "customers",
    "suppliers",
    "products",
    "categories",
    "customer_orders",
    "orderdetails",
    "employees",
    "shippers",
)

_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("threshold", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)


def report_builders(
    year: int = reports.DEFAULT_YEAR,
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
) -> dict[str, Builder]:
    """How to compute each report from the raw tables and earlier reports."""
    return {
        "customers_suppliers_by_city": lambda t, done: reports.customers_suppliers_by_city(
            t["customers"], t["suppliers"]
        ),
        "alphabetical_products": lambda t, done: reports.alphabetical_products(
            t["products"], t["categories"]
        ),
        "current_products": lambda t, done: reports.current_products(t["products"]),
        "orders_with_customers": lambda t, done: reports.orders_with_customers(
            t["customer_orders"], t["customers"]
        ),
        "products_above_average_price": lambda t, done: reports.products_above_average_price(
            t["products"]
        ),
        "products_by_category": lambda t, done: reports.products_by_category(
            t["products"], t["categories"]
        ),
        "quarterly_orders": lambda t, done: reports.quarterly_orders(
            t["customers"], t["customer_orders"], year
        ),
        "order_details_extended": lambda t, done: reports.order_details_extended(
            t["orderdetails"], t["products"]
        ),
        "invoices": lambda t, done: reports.invoices_of(
            done["orders_with_customers"],
            done["order_details_extended"],
            t["employees"],
            t["shippers"],
        ),
        "order_subtotals": lambda t, done: reports.order_subtotals(t["orderdetails"]),
        "product_sales_for_year": lambda t, done: reports.product_sales_for_year(
            t["orderdetails"], t["customer_orders"], t["products"], t["categories"], year, t.get(DATED_SALES)
        ),
        "category_sales_for_year": lambda t, done: reports.category_sales_of(
            done["product_sales_for_year"]
        ),
        "sales_by_category": lambda t, done: reports.sales_by_category(
            t["orderdetails"], t["customer_orders"], t["products"], t["categories"], year, t.get(DATED_SALES)
        ),
        "sales_totals_by_amount": lambda t, done: reports.sales_totals_of(
            done["order_subtotals"], t["customer_orders"], t["customers"], year, threshold
        ),
        "sales_summary_by_quarter": lambda t, done: reports.sales_summary_of(
            done["order_subtotals"], t["customer_orders"]
        ),
        "sales_summary_by_year": lambda t, done: done["sales_summary_by_quarter"],
    }


def computed_reports(
    tables: Tables,
    year: int = reports.DEFAULT_YEAR,
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
) -> dict[str, DataFrame]:
    """All sixteen reports as lazy DataFrames, without writing anything."""
    builders = report_builders(year, threshold)
    done: dict[str, DataFrame] = {}
    by_order = tables | {"orderdetails": dealt_by(tables["orderdetails"], "orderid")}
    for spec in serving_specs(year):
        inputs, earlier = by_order, done
        if spec.report == "order_details_extended":  # meets no order
            inputs = tables
        elif spec.report == "invoices":
            earlier = {name: dealt_by(done[name], "orderid") for name in DEPENDS_ON["invoices"]}
        done[spec.report] = builders[spec.report](inputs, earlier)
    return done


def _runs(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/_runs", _RUN_SCHEMA)


def _record_run(spark, root, run_id, year, threshold, state) -> None:
    row = [(run_id, int(year), str(threshold), state)]
    _runs(spark, root).commit(spark.createDataFrame(row, _RUN_SCHEMA), f"{state}-{run_id}")


def _serving_batch(stored: DataFrame, spec: ServingSpec) -> DataFrame:
    return conform_to_schema(stored, spec.schema)


# Reports that read another report's stored rows, and what they read.
DEPENDS_ON = {
    "invoices": ("orders_with_customers", "order_details_extended"),
    "category_sales_for_year": ("product_sales_for_year",),
    "sales_totals_by_amount": ("order_subtotals",),
    "sales_summary_by_quarter": ("order_subtotals",),
    "sales_summary_by_year": ("sales_summary_by_quarter",),
}

# What the other reports read of orders and lines. Orders with customers take whole order
# rows, once, and so straight from the extracts.
STAGED_COLUMNS = {
    "customer_orders": ("orderid", "customerid", "orderdate", "shippeddate"),
    "orderdetails": ("orderid", "productid", "unitprice", "quantity", "discount"),
}
WHOLE_ORDERS = "orders_with_customers"
# Staged beside them: product sales by year, from which two reports of each year are made.
DATED_SALES = "dated_product_sales"

# Reports of one year; the others are the same for every year.
YEARLY = {
    "quarterly_orders",
    "product_sales_for_year",
    "category_sales_for_year",
    "sales_by_category",
    "sales_totals_by_amount",
}

# Reports published at the same time. Spark runs jobs submitted from several
# threads side by side, which keeps the cluster busy while a small report
# waits on its commit; dependent reports start when their inputs are stored.
PARALLEL_REPORTS = 8


@dataclass(frozen=True)
class ReportStore:
    """What reports are computed from, and how their rows are stored and taken up again.

    Rows with an order id are stored in the buckets of the staged orders, if there are any.
    """

    tables: Tables
    staged: Tables
    buckets: OrderBuckets | None = None

    def inputs(self, report: str) -> Tables:
        return self.tables if report == WHOLE_ORDERS else self.staged

    def commit(
        self, table: SnapshotTable, spec: ServingSpec, rows: DataFrame, tag: str, counts: dict[str, Column] | None = None
    ) -> Snapshot:
        bucketed = self.buckets is not None and "orderid" in spec.columns
        return table.commit(rows, tag, counts, self.buckets.write if bucketed else None)

    def read(self, snapshot: Snapshot) -> DataFrame:
        if self.buckets is not None:
            return self.buckets.read(snapshot.path)
        return next(iter(self.tables.values())).sparkSession.read.parquet(snapshot.path)


@contextmanager
def report_store(spark: SparkSession, tables: Tables, root: str, years: Iterable[int], stage: bool = True):
    """Yield the :class:`ReportStore` for reports of ``years`` on ``tables``.

    Orders, lines and the years' product sales are staged below ``root`` meanwhile.
    """
    if not stage:
        yield ReportStore(tables, tables)
        return
    folder = f"{root.rstrip('/')}/_staged"
    with order_buckets(spark, tables["orderdetails"]) as buckets:
        with staged_by_order(spark, tables, folder, buckets=buckets, columns=STAGED_COLUMNS) as staged:
            sales = reports.dated_product_sales(staged["orderdetails"], staged["customer_orders"], years)
            with stored_meanwhile(sales, folder) as dated:
                yield ReportStore(tables, staged | {DATED_SALES: dated}, buckets)


def _run_steps(
    spark: SparkSession,
    store: ReportStore,
    root: str,
    run_id: str,
    year: int,
    threshold: Decimal | int,
    on_commit: Callable[[str, str], None] | None,
    parallel: int = PARALLEL_REPORTS,
) -> None:
    tag = f"run-{run_id}"
    builders = report_builders(year, threshold)
    specs = {spec.report: spec for spec in serving_specs(year)}
    stored: dict[str, DataFrame] = {}
    lock = threading.Lock()

    def publish_one(spec: ServingSpec) -> None:
        warehouse = warehouse_table(spark, root, spec)
        snap = warehouse.current()
        if snap is None or snap.tag != tag:
            with lock:
                inputs = dict(stored)
            report = builders[spec.report](store.inputs(spec.report), inputs)
            snap = store.commit(warehouse, spec, report, tag, _report_counts(spec))
            if on_commit:
                on_commit("warehouse", spec.warehouse_table)
        rows = store.read(snap)
        with lock:
            stored[spec.report] = rows

        serving = serving_table(spark, root, spec)
        served = serving.current()
        if served is None or served.tag != tag:
            served = upsert(
                serving,
                _serving_batch(rows, spec),
                spec.key,
                tag,
                order_by=spec.tiebreak,
                null_keys="drop",
            )
            counts = snap.counts or rows.agg(*(c.alias(n) for n, c in _report_counts(spec).items())).first().asDict()
            _record_counts(spark, root, run_id, spec, counts | served.counts)
            if on_commit:
                on_commit("serving", spec.serving_table)

    run_in_dependency_order(
        list(specs),
        DEPENDS_ON,
        lambda report: publish_one(specs[report]),
        parallel,
    )


def run_in_dependency_order(
    names: list[str],
    depends_on: dict[str, tuple[str, ...]],
    work: Callable[[str], None],
    parallel: int,
) -> None:
    """Run ``work`` for every name, each after the names it depends on.

    Up to ``parallel`` run at once. After the first failure nothing new is
    started; running work finishes and the failure is raised.
    """
    remaining = list(names)
    finished: set[str] = set()
    running: dict[Future, str] = {}
    failure: BaseException | None = None
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        while remaining or running:
            if failure is None:
                for name in list(remaining):
                    if len(running) >= parallel:
                        break
                    if all(dep in finished for dep in depends_on.get(name, ())):
                        remaining.remove(name)
                        running[pool.submit(work, name)] = name
            if not running:
                break
            done, _ = wait(list(running), return_when=FIRST_COMPLETED)
            for future in done:
                name = running.pop(future)
                error = future.exception()
                if error is not None:
                    failure = failure or error
                else:
                    finished.add(name)
            if failure is not None:
                remaining.clear()
    if failure is not None:
        raise failure
    unmet = [n for n in names if n not in finished]
    if unmet:
        raise RuntimeError(f"dependencies never finished for {unmet}")


def _report_counts(spec: ServingSpec) -> dict[str, Column]:
    """What is counted while a report is written: its rows, and those that its serving key rejects."""
    return {"rows": F.count(F.lit(1)), "rejected": F.count(F.when(null_key(spec.key), 1))}


# What a run records of each table, in this order.
COUNTS = ("rows", "rejected", *CHANGES)


def _record_counts(spark: SparkSession, root: str, run_id: str, spec: ServingSpec, counts: dict[str, int]) -> None:
    """Keep the counts of a table in the name of an empty file."""
    values = ".".join(str(counts[name]) for name in COUNTS)
    create_empty(spark, f"{root.rstrip('/')}/_counts/run-{run_id}/{spec.serving_table}.{values}")


def publish_counts(spark: SparkSession, root: str, run_id: str) -> dict[str, dict[str, int]]:
    """What a run counted while it wrote, by serving table; a table is missing if the run stopped before its record."""
    found = {}
    for entry in list_children(spark, f"{root.rstrip('/')}/_counts/run-{run_id}"):
        table, *values = entry.name.split(".")
        found[table] = dict(zip(COUNTS, map(int, values)))
    return found


def publish_changes(spark: SparkSession, root: str, run_id: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Per serving table, how many keys the run inserted, replaced and kept, and the rows it then had."""
    counts = publish_counts(spark, root, run_id)
    rows = [
        (spec.serving_table, *(counts[spec.serving_table][c] for c in CHANGES), sum(counts[spec.serving_table][c] for c in CHANGES))
        for spec in serving_specs(year)
    ]
    return spark.createDataFrame(rows, "table_name string, inserted bigint, replaced bigint, kept bigint, final_rows bigint")


def publish_summary(
    spark: SparkSession, root: str, run_id: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Per serving table: report rows, distinct served keys and rejected rows.

    The counts were taken while the tables were written. Only a table whose run
    stopped just before its record is counted again.
    """
    known = publish_counts(spark, root, run_id)
    if known.keys() >= {spec.serving_table for spec in serving_specs(year)}:
        rows = [
            (spec.serving_table, c["rows"], c["inserted"] + c["replaced"], c["rejected"])
            for spec in serving_specs(year)
            for c in [known[spec.serving_table]]
        ]
        return spark.createDataFrame(
            rows, "table_name string, warehouse_rows bigint, served_rows bigint, rejected_rows bigint"
        )
    tag = f"run-{run_id}"
    parts = []
    for spec in serving_specs(year):
        snap = warehouse_table(spark, root, spec).current()
        if snap is None or snap.tag != tag:
            raise RuntimeError(f"run {run_id} has not written {spec.warehouse_table}")
        rows = spark.read.parquet(snap.path)
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("warehouse_rows"),
                F.count_distinct(*[F.col(k) for k in spec.key]).alias("served_rows"),
                F.count(F.when(null_key(spec.key), F.lit(1))).alias("rejected_rows"),
            ).select(
                F.lit(spec.serving_table).alias("table_name"),
                F.col("warehouse_rows").cast("bigint"),
                F.col("served_rows").cast("bigint"),
                F.col("rejected_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def publish_reports(
    spark: SparkSession,
    tables: Tables,
    root: str,
    year: int = reports.DEFAULT_YEAR,
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
    run_id: str | None = None,
    on_commit: Callable[[str, str], None] | None = None,
    stage_orders: bool = True,
) -> DataFrame:
    """Run the report job into the tables below ``root``; return its summary.

    Serving tables that do not exist yet are provisioned first. ``on_commit``
    is called with ("warehouse" or "serving", table name) after each
    committed write, for progress reporting. ``stage_orders`` writes orders
    and lines bucketed by order id first (see ``sinks.staging``).
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    create_serving_tables(spark, root, year=year)
    _record_run(spark, root, run_id, year, threshold, "started")
    with report_store(spark, tables, root, [year], stage_orders) as store:
        _run_steps(spark, store, root, run_id, year, threshold, on_commit)
    _record_run(spark, root, run_id, year, threshold, "finished")
    return publish_summary(spark, root, run_id, year)


def resume_publish(
    spark: SparkSession,
    tables: Tables,
    root: str,
    on_commit: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """Finish the last report run below ``root`` with its own parameters.

    A finished run is left as it is; either way the run's summary is
    returned, so running this again changes nothing.
    """
    last = _runs(spark, root).current()
    if last is None:
        raise RuntimeError(f"no report run has started below {root}")
    run = _runs(spark, root).read().first()
    if run["state"] != "finished":
        create_serving_tables(spark, root, year=run["year"])
        with report_store(spark, tables, root, [run["year"]]) as store:
            _run_steps(
                spark, store, root, run["run_id"], run["year"], Decimal(run["threshold"]),
                on_commit,
            )
        _record_run(spark, root, run["run_id"], run["year"], run["threshold"], "finished")
    return publish_summary(spark, root, run["run_id"], run["year"])


def serving_full_refresh(
    spark: SparkSession,
    tables: Tables,
    root: str,
    year: int = reports.DEFAULT_YEAR,
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Empty every serving table, keeping its schema, and reload it.

    Rows from earlier loads (such as products since discontinued) disappear.
    Returns each serving table's row count afterwards, as counted while it was written.
    """
    run_id = uuid.uuid4().hex[:12]
    create_serving_tables(spark, root, reset=True, tag=f"truncate-{run_id}", year=year)
    publish_reports(spark, tables, root, year, threshold, run_id=run_id)
    return publish_changes(spark, root, run_id, year).select("table_name", F.col("final_rows").alias("served_rows"))


def published_tables(
    spark: SparkSession, root: str, year: int = reports.DEFAULT_YEAR
) -> dict[str, DataFrame]:
    """The current warehouse and serving tables below ``root``, by name.

    Of the tables that hold one year's sales, those of ``year`` are given.

    Warehouse tables keep their names; serving tables get the prefix
    ``serving_``. Register them as views to query them with SQL, for example
    ``for name, df in published_tables(spark, root).items():
    df.createOrReplaceTempView(name)``.
    """
    tables = {}
    for spec in serving_specs(year):
        warehouse = warehouse_table(spark, root, spec)
        if warehouse.exists():
            tables[spec.warehouse_table] = warehouse.read()
        tables[f"serving_{spec.serving_table}"] = serving_table(spark, root, spec).read()
    return tables


# --- checks on the reports ------------------------------------------------------

# The money column that a report's total adds up; no report has two of them.
_TOTALLED = ("extendedprice", "subtotal", "productsales", "categorysales", "saleamount")


def table_totals(name: str, df: DataFrame) -> DataFrame:
    """One row: ``table_name``, ``row_count`` and ``sales_total`` (null without a money column)."""
    money = next((F.sum(c) for c in _TOTALLED if c in df.columns), F.lit(None))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), money.cast(AMOUNT).alias("sales_total")
    ).select(F.lit(name).alias("table_name"), "row_count", "sales_total")


def report_totals(
    tables: Tables,
    year: int = reports.DEFAULT_YEAR,
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rows and sales of each report, to compare runs over different deliveries of the tables."""
    done = computed_reports(tables, year, threshold)
    parts = [table_totals(spec.serving_table, done[spec.report]) for spec in serving_specs(year)]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("row_count", "report_rows")


def _key_profile(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """report_rows, null_key_rows, distinct_keys, colliding_keys, lost_rows.

    One grouping by the key (null keys form their own groups) and one
    roll-up of the per-key counts.
    """
    keyed = ~null_key(key)
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(
        keyed.alias("keyed"), "n"
    )
    rolled = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("report_rows"),
        F.coalesce(F.sum(F.when(~F.col("keyed"), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(F.col("keyed"), F.lit(1))).alias("distinct_keys"),
        F.count(F.when(F.col("keyed") & (F.col("n") > 1), F.lit(1))).alias("colliding_keys"),
    )
    return rolled.select(
        F.lit(name).alias("table_name"),
        F.col("report_rows").cast("bigint"),
        F.col("null_key_rows").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        F.col("colliding_keys").cast("bigint"),
        (F.col("report_rows") - F.col("null_key_rows") - F.col("distinct_keys"))
        .cast("bigint")
        .alias("lost_rows"),
    )


def serving_key_collisions(
    tables: Tables,
    year: int = reports.DEFAULT_YEAR,
    threshold: Decimal | int = reports.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per report, how many rows its serving key would merge or reject.

    The product sales report by category is also profiled under a key on
    the category alone, which would keep one product per category.
    """
    done = computed_reports(tables, year, threshold)
    parts = [
        _key_profile(spec.serving_table, done[spec.report], spec.key)
        for spec in serving_specs(year)
    ]
    parts.append(
        _key_profile(
            "sales_by_category_original_key", done["sales_by_category"], ("categoryid",)
        )
    )
    return reduce(DataFrame.unionByName, parts)


def report_totals_reconciliation(
    tables: Tables, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Cross-checks of totals between reports that must or should agree."""
    done = computed_reports(tables, year)

    def totals(name: str, left: tuple[str, str], right: tuple[str, str]) -> DataFrame:
        sides = [
            done[report].select(F.lit(side).alias("side"), F.col(column).alias("v"))
            for side, (report, column) in (("left", left), ("right", right))
        ]
        summed = sides[0].unionByName(sides[1]).agg(
            *[
                F.coalesce(F.sum(F.when(F.col("side") == side, F.col("v"))), F.lit(0))
                .cast(AMOUNT)
                .alias(f"{side}_value")
                for side in ("left", "right")
            ]
        )
        return summed.select(
            F.lit(name).alias("check_name"),
            "left_value",
            "right_value",
            (F.col("left_value") == F.col("right_value")).alias("equal"),
        )

    checks = [
        ("product_vs_category_sales", ("product_sales_for_year", "productsales"),
         ("category_sales_for_year", "categorysales")),
        ("invoices_vs_details_extended", ("invoices", "extendedprice"),
         ("order_details_extended", "extendedprice")),
        ("details_extended_vs_subtotals", ("order_details_extended", "extendedprice"),
         ("order_subtotals", "subtotal")),
        ("summary_quarter_vs_year", ("sales_summary_by_quarter", "subtotal"),
         ("sales_summary_by_year", "subtotal")),
    ]
    parts = [totals(*check) for check in checks]
    return reduce(DataFrame.unionByName, parts)


def serving_conform_products_by_category(
    products: DataFrame, categories: DataFrame
) -> DataFrame:
    """The products_by_category report converted to its serving types."""
    spec = SPECS_BY_REPORT["products_by_category"]
    return conform_to_schema(reports.products_by_category(products, categories), spec.schema)
