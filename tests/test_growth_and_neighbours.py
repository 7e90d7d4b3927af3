"""Files that grow between calls, neighbouring files, and sizes far beyond the test tables."""

from __future__ import annotations

import datetime as dt
import re
import shutil
import tempfile

import pytest
from conftest import rows_of, tables_dir
from pyspark.sql import functions as F

from ledgerview import jobs
from ledgerview.operators.joins import has_at_most
from ledgerview.operators.quality import store_order_lines
from ledgerview.plans.reports import order_details_extended
from ledgerview.schemas import RAW_SCHEMAS
from ledgerview.sinks.incremental import apply_load_days
from ledgerview.sinks.keyed import merge_with_changes
from ledgerview.sinks.serving import SPECS_BY_REPORT
from ledgerview.sinks.staging import bucket_count, order_buckets, staged_by_order
from ledgerview.sources.tables import read_table


def _folder() -> str:
    return tempfile.mkdtemp(prefix="ledgerview-growth-")


def test_a_lookup_that_grew_is_counted_again(spark):
    path = _folder() + "/t"
    spark.range(10).write.parquet(path)
    assert has_at_most(spark.read.parquet(path), 100)
    spark.range(1000).write.mode("append").parquet(path)
    assert not has_at_most(spark.read.parquet(path), 100)


def test_order_lines_are_not_shuffled_for_product_names(spark):
    lines = read_table(spark, tables_dir("sf0.001"), "orderdetails")
    names = spark.range(200_001).select(F.col("id").alias("productid"), F.lit("made up").alias("productname"))
    plan = order_details_extended(lines, names)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_bucket_count_stays_valid():
    assert bucket_count(0) == 8
    assert bucket_count(300 << 20) == 128
    assert bucket_count(1 << 38) == 65536
    assert bucket_count(1 << 40) == 65536
    assert bucket_count(100 << 40) < 100_000


def test_staging_writes_one_file_per_bucket(spark):
    path = tables_dir("sf0.001")
    tables = {n: read_table(spark, path, n).repartition(12) for n in ("orderdetails", "customer_orders")}
    with staged_by_order(spark, tables, _folder()) as staged:
        for name, table in staged.items():
            assert len(table.inputFiles()) <= 8
            assert table.count() == tables[name].count()


def test_stored_orders_reach_their_serving_table_without_a_shuffle(spark):
    spec = SPECS_BY_REPORT["invoices"]
    report, path = jobs.invoices(spark, tables_dir("sf0.001")), _folder() + "/invoices"
    with order_buckets(spark, read_table(spark, tables_dir("sf0.001"), "orderdetails")) as buckets:
        buckets.write(report, path)
        stored = buckets.read(path)
        assert len(stored.inputFiles()) <= buckets.count
        assert rows_of(stored) == rows_of(report)
        none = stored.limit(0)
        plan = merge_with_changes(none, stored, spec.key, spec.tiebreak)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "job", [jobs.sales_by_customer_year, jobs.report_totals_reconciliation, jobs.serving_key_collisions]
)
def test_orders_meet_their_lines_in_partitions_that_are_never_merged(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(orderid#\d+L, 8\), REPARTITION_BY_NUM", plan)


def test_streams_read_only_their_own_table(spark):
    path = _folder()
    for name in ("orderdetails.parquet", "orderdetails_old.parquet"):
        shutil.copyfile(f"{tables_dir('sf0.001')}/orderdetails.parquet", f"{path}/{name}")
    assert rows_of(jobs.stream_order_subtotals(spark, path)) == rows_of(jobs.order_subtotals(spark, path))


def test_stored_parts_add_up_to_the_input(spark):
    lines, orders, products = (
        read_table(spark, tables_dir("sf0.001"), n) for n in ("orderdetails", "customer_orders", "products")
    )
    bad, good = store_order_lines(lines, orders, products, _folder() + "/lines")
    assert bad.where("reason is null").count() == 0
    assert rows_of(bad.select(*lines.columns)) + rows_of(good) == rows_of(lines)


def _orders(spark, *rows):
    schema = RAW_SCHEMAS["customer_orders"]
    base = dict.fromkeys(schema.fieldNames())
    made = [dict(base, orderid=i, orderdate=dt.datetime(1997, 1, 1), loadedat=t) for i, t in rows]
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in made], schema)


def test_rows_loaded_later_on_an_applied_day_are_merged(spark):
    path = _folder() + "/orders"
    morning, evening = dt.datetime(1997, 1, 2, 8), dt.datetime(1997, 1, 2, 20)
    apply_load_days(spark, _orders(spark, (1, morning)), path)
    table = apply_load_days(spark, _orders(spark, (1, morning), (2, evening), (1, evening)), path)
    assert sorted((r.orderid, r.loadedat) for r in table.read().collect()) == [(1, evening), (2, evening)]


def test_no_late_row_is_lost(spark):
    path = _folder() + "/orders"
    morning, evening, next_day = dt.datetime(1997, 1, 2, 8), dt.datetime(1997, 1, 2, 20), dt.datetime(1997, 1, 3)
    apply_load_days(spark, _orders(spark, (1, evening), (9, next_day)), path)
    # A second file with the same load time, and one with an earlier one.
    apply_load_days(spark, _orders(spark, (2, evening)), path)
    for number in range(3, 12):
        table = apply_load_days(spark, _orders(spark, (number, morning), (1, morning)), path)
    assert table.base.exists()
    got = {r.orderid: r.loadedat for r in table.read().collect()}
    assert got == {**{n: morning for n in range(3, 12)}, 1: evening, 2: evening, 9: next_day}


def test_a_missing_load_time_is_an_error(spark):
    with pytest.raises(ValueError, match="load time"):
        apply_load_days(spark, _orders(spark, (1, None), (2, dt.datetime(1997, 1, 2))), _folder() + "/orders")
