"""Snapshot tables, keyed upserts, provisioning and the daily keyed merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for, duck_rows, rows_of, tables_dir
from ledgerview.operators.conform import conform_to_schema
from ledgerview.operators.latest import current_orders
from ledgerview.plans import reference_sql
from ledgerview.schemas import RAW_SCHEMAS
from ledgerview.sinks.incremental import DailyTable, apply_load_days
from ledgerview.sinks.keyed import ChangeLogTable, NullKeyError, upsert
from ledgerview.sinks.serving import SERVING_SPECS, provision_serving_tables, serving_table
from ledgerview.sinks.snapshots import SnapshotTable
from ledgerview.sources.tables import read_table

SCHEMA = "k bigint, v string"


def _folder() -> str:
    return tempfile.mkdtemp(prefix="ledgerview-sink-")


def test_upsert_replaces_inserts_and_keeps(spark):
    table = SnapshotTable(spark, _folder() + "/t", spark.createDataFrame([], SCHEMA).schema)
    upsert(table, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), ["k"], "first")
    upsert(table, spark.createDataFrame([(2, None), (3, "c")], SCHEMA), ["k"], "second")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, None), (3, "c")]
    # applying the same batch again changes nothing
    upsert(table, spark.createDataFrame([(2, None), (3, "c")], SCHEMA), ["k"], "again")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, None), (3, "c")]
    assert [s.tag for s in table.snapshots()] == ["first", "second", "again"]


def test_null_key_batch_is_rejected_and_table_unchanged(spark):
    table = SnapshotTable(spark, _folder() + "/t", spark.createDataFrame([], SCHEMA).schema)
    upsert(table, spark.createDataFrame([(1, "a")], SCHEMA), ["k"], "first")
    with pytest.raises(NullKeyError):
        upsert(table, spark.createDataFrame([(None, "x"), (4, "d")], SCHEMA), ["k"], "bad")
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    upsert(table, spark.createDataFrame([(None, "x"), (4, "d")], SCHEMA), ["k"], "dropped",
           null_keys="drop")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (4, "d")]


def test_repeated_batch_keys_resolve_by_tiebreak(spark):
    schema = "k bigint, price double, qty int"
    table = SnapshotTable(spark, _folder() + "/t", spark.createDataFrame([], schema).schema)
    batch = spark.createDataFrame([(1, 2.0, 5), (1, 3.0, 1), (1, 3.0, 2), (2, None, 1)], schema)
    upsert(table, batch, ["k"], "t", order_by=["price", "qty"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 3.0, 2), (2, None, 1)]


def test_uncommitted_snapshot_is_ignored(spark):
    path = _folder() + "/t"
    table = SnapshotTable(spark, path, spark.createDataFrame([], SCHEMA).schema)
    table.commit(spark.createDataFrame([(1, "a")], SCHEMA), "good")
    spark.createDataFrame([(9, "partial")], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{path}/v00000002.cut")
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    snap = table.commit(spark.createDataFrame([(2, "b")], SCHEMA), "next")
    assert snap.number == 3
    assert [tuple(r) for r in table.read().collect()] == [(2, "b")]


def test_provisioning_creates_typed_empty_tables_and_keeps_rows(spark):
    root = _folder()
    columns = provision_serving_tables(spark, root).collect()
    assert {r.table_name for r in columns} == {s.serving_table for s in SERVING_SPECS}
    keyed = {(r.table_name, r.column_name): r.key_position for r in columns}
    assert keyed[("sales_by_category", "categoryid")] == 1
    assert keyed[("sales_by_category", "productname")] == 2
    positions = [r.column_position for r in columns if r.table_name == "order_subtotals"]
    assert positions == [1, 2]
    types = {(r.table_name, r.column_name): r.data_type for r in columns}
    assert types[("products_by_category", "discontinued")] == "boolean"
    assert types[("invoices", "extendedprice")] == "decimal(38,4)"
    spec = SERVING_SPECS[2]
    table = serving_table(spark, root, spec)
    upsert(table, spark.createDataFrame([(1, "x")], "productid bigint, productname string"),
           spec.key, "load")
    def row_counts(columns):
        return {r.table_name: r.table_rows for r in columns.collect()}

    empty = dict.fromkeys((s.serving_table for s in SERVING_SPECS), 0)
    assert row_counts(provision_serving_tables(spark, root)) == empty | {spec.serving_table: 1}
    assert table.read().count() == 1
    assert row_counts(provision_serving_tables(spark, root, reset=True)) == empty
    assert table.read().count() == 0
    assert table.read().schema == spec.schema


def test_conform_to_schema_turns_flags_into_booleans(spark):
    df = spark.createDataFrame(
        [(0, "a", dt.datetime(1997, 5, 1, 12, 0)), (1, "b", None), (2, None, None),
         (None, "d", None)],
        "discontinued int, name string, ts timestamp_ntz",
    )
    target = spark.createDataFrame([], "name string, discontinued boolean, ts date").schema
    got = [tuple(r) for r in conform_to_schema(df, target).collect()]
    assert got == [("a", False, dt.date(1997, 5, 1)), ("b", True, None), (None, True, None),
                   ("d", None, None)]
    with pytest.raises(ValueError):
        conform_to_schema(df.drop("name"), target)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_merge_equals_current_orders_and_resumes(spark, folder):
    path = tables_dir(folder)
    orders = read_table(spark, path, "customer_orders")
    target = _folder() + "/orders"
    days = sorted(r.d for r in orders.selectExpr("to_date(loadedat) AS d").distinct().collect())
    stop = days[len(days) // 2]

    class Stop(Exception):
        pass

    def stop_at(day):
        if day >= stop:
            raise Stop

    with pytest.raises(Stop):
        apply_load_days(spark, orders, target, on_commit=stop_at)
    # The table holds exactly the days up to the stop.
    partial = DailyTable(spark, target, orders.schema)
    assert partial.last_day() == stop and len(partial.applied()) == days.index(stop) + 1
    until = current_orders(orders.where(F.to_date("loadedat") <= F.lit(stop)))
    assert_same_rows(rows_of(partial.read()), rows_of(until))
    table = apply_load_days(spark, orders, target)
    assert [r.day for r in table.applied()] == days
    expected = duck_rows(duck_for(path), reference_sql("current_orders"))
    assert_same_rows(rows_of(table.read()), expected)
    before = table.loads.current()
    apply_load_days(spark, orders, target)
    assert table.loads.current() == before


def test_daily_merge_rejects_a_day_with_a_null_key(spark):
    schema = RAW_SCHEMAS["customer_orders"]
    base = dict.fromkeys(schema.fieldNames())
    rows = []
    for orderid, day, hour in ((1, 1, 1), (2, 1, 2), (1, 2, 1), (None, 3, 1), (3, 4, 1)):
        row = dict(base, orderid=orderid, orderdate=dt.datetime(1997, 1, day),
                   loadedat=dt.datetime(1997, 1, day, hour), customerid=f"C{day}")
        rows.append(tuple(row[f] for f in schema.fieldNames()))
    orders = spark.createDataFrame(rows, schema)
    target = _folder() + "/orders"
    with pytest.raises(NullKeyError):
        apply_load_days(spark, orders, target)
    table = DailyTable(spark, target, schema)
    assert table.last_day() == dt.date(1997, 1, 2)
    assert sorted((r.orderid, r.customerid) for r in table.read().collect()) == [
        (1, "C2"),
        (2, "C1"),
    ]



def test_change_log_table_reads_latest_rows_across_compactions(spark):
    schema = spark.createDataFrame([], "k bigint, v string, n int").schema
    table = ChangeLogTable(spark, _folder() + "/t", schema, ["k"], ["n"], compact_every=2)
    batches = [
        [(1, "a", 1), (2, "b", 1)],
        [(2, "c", 5), (2, "d", 3), (3, "e", 1)],
        [(1, None, 0)],
        [(4, "f", 1), (3, "g", 0)],
        [(5, "h", 1)],
    ]
    for i, rows in enumerate(batches):
        table.apply(spark.createDataFrame(rows, schema), f"batch-{i}")
    assert table.base.current().tag == "upto-4"
    assert table.last_tag() == "batch-4"
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(1, None, 0), (2, "c", 5), (3, "g", 0), (4, "f", 1), (5, "h", 1)]
