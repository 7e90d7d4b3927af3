"""Streaming jobs: any batch split, any arrival order, restarts without loss."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for, duck_rows, rows_of, tables_dir
from ledgerview.plans import reference_sql
from ledgerview.sources.tables import read_table
from ledgerview.streaming import keyed_results

FOLDER = "odd"


def _split(df, folder, parts, order_col=None, descending=False):
    """Write ``df`` as ``parts`` files; with ``order_col`` newest rows come first."""
    if order_col is None:
        df.repartition(parts).write.parquet(folder)
        return
    ordered = F.col(order_col).desc() if descending else F.col(order_col).asc()
    df.repartitionByRange(parts, ordered).write.parquet(folder)


@pytest.fixture(scope="module")
def duck():
    return duck_for(tables_dir(FOLDER))


def test_order_subtotals_over_many_batches(spark, duck):
    lines = read_table(spark, tables_dir(FOLDER), "orderdetails")
    src = tempfile.mkdtemp(prefix="ledgerview-src-") + "/lines"
    _split(lines, src, 6)
    out = tempfile.mkdtemp(prefix="ledgerview-out-")
    got = keyed_results.stream_order_subtotals(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(rows_of(got), duck_rows(duck, reference_sql("order_subtotals")))


def test_current_lines_with_newest_rows_arriving_first(spark, duck):
    lines = read_table(spark, tables_dir(FOLDER), "orderdetails")
    src = tempfile.mkdtemp(prefix="ledgerview-src-") + "/lines"
    _split(lines, src, 5, order_col="loadedat", descending=True)
    out = tempfile.mkdtemp(prefix="ledgerview-out-")
    got = keyed_results.stream_current_order_lines(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(rows_of(got), duck_rows(duck, reference_sql("current_order_lines")))


def test_orders_upsert_resumes_after_a_restart(spark, duck):
    orders = read_table(spark, tables_dir(FOLDER), "customer_orders")
    src = tempfile.mkdtemp(prefix="ledgerview-src-") + "/orders"
    first, second = orders.randomSplit([0.5, 0.5], seed=7)
    _split(first, src, 3, order_col="loadedat", descending=True)
    out = tempfile.mkdtemp(prefix="ledgerview-out-")
    keyed_results.stream_orders_upsert(spark, src, out, max_files_per_trigger=1)
    second.repartition(3).write.mode("append").parquet(src)
    got = keyed_results.stream_orders_upsert(spark, src, out, max_files_per_trigger=2)
    assert_same_rows(rows_of(got), duck_rows(duck, reference_sql("current_orders")))
    # a run with nothing new changes nothing
    again = keyed_results.stream_orders_upsert(spark, src, out)
    assert_same_rows(rows_of(again), rows_of(got))


def test_a_replayed_micro_batch_is_written_once(spark):
    from ledgerview.sinks.keyed import ChangeLogTable

    schema = spark.createDataFrame([], "k bigint, v string").schema
    path = tempfile.mkdtemp(prefix="ledgerview-out-") + "/table"
    write = keyed_results.batch_writer(spark, path, schema, ["k"])
    write(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    write(spark.createDataFrame([(2, "c")], schema), 1)
    # a stop after the table write but before the query's own commit replays batch 1
    write(spark.createDataFrame([(2, "c")], schema), 1)
    table = ChangeLogTable(spark, path, schema, ["k"])
    assert len(table.changes.snapshots()) == 2
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "c")]
