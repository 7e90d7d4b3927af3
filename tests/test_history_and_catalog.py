"""Order history, retention, reports from text extracts and reports in the catalog."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import rows_of, tables_dir
from ledgerview import jobs
from ledgerview.plans.catalog import publish_to_catalog
from ledgerview.plans.history import customer_retention, order_history
from ledgerview.plans.publish import REPORT_INPUTS
from ledgerview.schemas import RAW_SCHEMAS
from ledgerview.sinks.snapshots import SnapshotTable
from ledgerview.sources.csv_extracts import read_csv_table, write_csv_table
from ledgerview.sources.tables import discover_tables, read_table


def order(orderid, loaded, customer="AAAA00000001", ordered=dt.datetime(1997, 1, 5), shipped=None):
    """A made-up order row; ``loaded`` is a day of March 1997."""
    given = {
        "orderid": orderid,
        "customerid": customer,
        "orderdate": ordered,
        "shippeddate": shipped,
        "loadedat": dt.datetime(1997, 3, loaded),
    }
    return tuple(given.get(name) for name in RAW_SCHEMAS["customer_orders"].fieldNames())


def test_order_history_joins_repeats_and_keeps_returning_states(spark):
    shipped = dt.datetime(1997, 2, 1)
    rows = [order(1, 4), order(1, 1), order(1, 1), order(1, 2), order(1, 3, shipped=shipped), order(2, 9, None)]
    history = order_history(spark.createDataFrame(rows, RAW_SCHEMAS["customer_orders"]))
    day = lambda n: dt.datetime(1997, 3, n)
    found = history.orderBy("orderid", "state_number").collect()
    assert [(r.orderid, r.state_number, r.valid_from, r.valid_to, r.shippeddate) for r in found] == [
        (1, 1, day(1), day(3), None),
        (1, 2, day(3), day(4), shipped),
        (1, 3, day(4), None, None),
        (2, 1, day(9), None, None),
    ]


def test_current_states_are_the_current_orders(spark):
    folder = tables_dir("sf0.001")
    last = jobs.order_history(spark, folder).where("valid_to is null").drop("state_number", "valid_from", "valid_to")
    current = jobs.current_orders(spark, folder).drop("loadedat")
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()


def test_retention_fills_quarters_without_orders(spark):
    a, b = "AAAA00000001", "BBBB00000002"
    rows = [
        order(1, 1, a, dt.datetime(1997, 2, 1)),
        order(2, 1, b, dt.datetime(1997, 3, 31, 23, 59)),
        order(3, 1, a, dt.datetime(1997, 7, 1)),
        order(4, 1, "CCCC00000003", dt.datetime(1997, 4, 1)),
        order(5, 1, a.lower(), dt.datetime(1998, 4, 1)),  # names no customer exactly
    ]
    customers = spark.createDataFrame([(a,), (b,), ("CCCC00000003",)], "customerid string")
    found = customer_retention(spark.createDataFrame(rows, RAW_SCHEMAS["customer_orders"]), customers)
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(1997, 1, 1), 0, 2, 2, 1.0),
        (dt.date(1997, 1, 1), 1, 2, 0, 0.0),
        (dt.date(1997, 1, 1), 2, 2, 1, 0.5),
        (dt.date(1997, 4, 1), 0, 1, 1, 1.0),
        (dt.date(1997, 4, 1), 1, 1, 0, 0.0),
    ]


def test_text_extracts_take_iso_and_month_first_dates(spark):
    folder = tempfile.mkdtemp(prefix="ledgerview-dates-")
    with open(f"{folder}/orderdetails.csv", "w") as out:
        out.write("orderid,productid,unitprice,quantity,discount,loadedat\n")
        for written in ("2/28/1997 0:00", "2/28/1997", "1997-02-28", "1997-02-28T00:00:00.000000", "1997-02-28 00:00:00"):
            out.write(f"1,2,3.5,4,0,{written}\n")
        out.write("1,,3.5,,0,\n")
    rows = read_csv_table(spark, f"{folder}/orderdetails.csv", "orderdetails").collect()
    assert [r.loadedat for r in rows] == [dt.datetime(1997, 2, 28)] * 5 + [None]
    with open(f"{folder}/orderdetails.csv", "a") as out:
        out.write("1,2,3.5,4,0,28 February\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_csv_table(spark, f"{folder}/orderdetails.csv", "orderdetails").collect()


def test_missing_and_unreadable_tables_are_errors(spark):
    folder = tempfile.mkdtemp(prefix="ledgerview-load-")
    with pytest.raises(FileNotFoundError, match="shippers"):
        read_table(spark, folder, "shippers")
    open(f"{folder}/shippers.txt", "w").close()
    with pytest.raises(ValueError, match="shippers"):
        discover_tables(spark, folder)


def test_each_year_keeps_its_sales_tables_in_the_catalog(spark):
    folder, root = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="ledgerview-catalog-")
    tables = {name: read_table(spark, folder, name) for name in REPORT_INPUTS}
    names = publish_to_catalog(spark, tables, root, (1997, 1998))
    assert len(names) == 18
    for year in (1997, 1998):
        expected = jobs.category_sales_by_ship_year(spark, folder).where(f"year = {year}").drop("year")
        assert rows_of(spark.table(f"category_sales_for_{year}")) == rows_of(expected)
    # The copies of the first year's run are gone, except for its own sales tables.
    assert [s.tag for s in SnapshotTable(spark, f"{root}/warehouse/invoices").snapshots()] == ["catalog-1998"]
    # Invoices are the same for both years and so were written once, sales by category twice.
    for name, number in (("invoices", 1), ("sales_by_category", 2)):
        assert [s.number for s in SnapshotTable(spark, f"{root}/warehouse/{name}").snapshots()] == [number]
    assert rows_of(spark.table("invoices")) == rows_of(jobs.invoices(spark, folder))
    expected = jobs.sales_by_category_by_year(spark, folder).where("year = 1998").drop("year")
    assert rows_of(spark.table("sales_by_category")) == rows_of(expected)
    for name in names:
        spark.sql(f"drop table {name}")


def test_invoices_from_text_extracts_equal_those_from_parquet(spark):
    source, folder = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="ledgerview-text-")
    for name in REPORT_INPUTS:
        write_csv_table(read_table(spark, source, name), f"{folder}/{name}.csv")
    assert rows_of(jobs.invoices(spark, folder)) == rows_of(jobs.invoices(spark, source))
