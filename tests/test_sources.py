"""Loading folders of extracts and reading comma-separated extracts exactly."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import tables_dir
from ledgerview.schemas import RAW_SCHEMAS
from ledgerview.sources.csv_extracts import (
    CORRUPT_COLUMN,
    read_csv_table,
    roundtrip_differences,
    write_csv_table,
)
from ledgerview.sources.tables import discover_tables, load_folder, load_summary, read_table


def test_load_folder_registers_declared_tables_and_skips_markers(spark):
    folder = tempfile.mkdtemp(prefix="ledgerview-load-")
    for name in ("categories", "shippers"):
        shutil.copy(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"), folder)
    open(os.path.join(folder, "_SUCCESS"), "w").close()
    open(os.path.join(folder, ".hidden.parquet"), "w").close()
    frames = load_folder(spark, folder)
    assert sorted(frames) == ["categories", "shippers"]
    assert spark.table("shippers").count() == 6
    summary = {r.table_name: (r.row_count, r.column_count) for r in load_summary(spark, frames).collect()}
    assert summary == {"categories": (16, 3), "shippers": (6, 3)}


def test_two_files_for_one_table_are_an_error(spark):
    folder = tempfile.mkdtemp(prefix="ledgerview-load-")
    shutil.copy(os.path.join(tables_dir("sf0.001"), "shippers.parquet"), folder)
    write_csv_table(read_table(spark, tables_dir("sf0.001"), "shippers"), os.path.join(folder, "shippers.csv"))
    with pytest.raises(ValueError, match="shippers"):
        discover_tables(spark, folder)


def _odd_customers(spark):
    # Made-up rows for the test: quotes, commas, line breaks, blanks, empty
    # text versus null, leading zeros and non-ASCII letters.
    rows = [
        ("ABCD00000001", 'Say "Hi", Ltd', "Ann\nLee", None, "  12 Main St  ", "Lyon", None,
         "00123", "France", ""),
        ("ABCD00000002", "", "Bo", "Owner", "x", "LYON", "", None, "Deutschland", "+49 1"),
        ("ABCD00000003", "Zoë & Søren  ", "Ⅻ 𝄞", "a,b", "line1\r\nline2", "São Paulo", None,
         "0", "Brasil", None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["customers"])


def test_csv_extract_round_trip_is_exact(spark):
    original = _odd_customers(spark)
    path = tempfile.mkdtemp(prefix="ledgerview-csv-") + "/customers"
    write_csv_table(original, path)
    back = read_csv_table(spark, path, "customers")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    diff = roundtrip_differences("customers", original, read_csv_table(spark, path, "customers", "keep"))
    assert [tuple(r) for r in diff.collect()] == [("customers", 3, 0)]


def test_csv_round_trip_of_timestamps_and_numbers(spark):
    rows = [
        (1, 2, 0.1, 3, 0.05, dt.datetime(1997, 1, 31, 8, 15, 0, 123456)),
        (2, None, 1e-7, None, None, dt.datetime(1998, 12, 31)),
        (3, 5, 12345678.91, 0, 0.25, None),
    ]
    original = spark.createDataFrame(rows, RAW_SCHEMAS["orderdetails"])
    path = tempfile.mkdtemp(prefix="ledgerview-csv-") + "/lines"
    write_csv_table(original, path)
    back = read_csv_table(spark, path, "orderdetails")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))


def test_malformed_rows_are_reported_not_dropped(spark):
    folder = tempfile.mkdtemp(prefix="ledgerview-csv-")
    with open(os.path.join(folder, "shippers.csv"), "w") as f:
        f.write('shipperid,companyname,phone\n1,"Fast",\nnot-a-number,"Slow","1"\n')
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "shippers").collect()
    kept = read_csv_table(spark, folder, "shippers", malformed="keep")
    # Spark parses only the columns a query uses, so check with all of them.
    bad = kept.where(kept[CORRUPT_COLUMN].isNotNull()).collect()
    assert len(bad) == 1 and "not-a-number" in bad[0][CORRUPT_COLUMN]
    original = spark.createDataFrame([(1, "Fast", None), (2, "Slow", "1")], RAW_SCHEMAS["shippers"])
    diff = roundtrip_differences("shippers", original, kept).collect()[0]
    assert diff.rows_read == 2 and diff.mismatched_rows == 2


_text = st.one_of(
    st.none(),
    st.text(
        alphabet=st.sampled_from(list('ab ,"\n\r\t\'0é𝄞;x')),
        max_size=8,
    ),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(_text, _text), min_size=1, max_size=6))
def test_csv_round_trip_of_random_text(spark, values):
    # Made-up shipper rows whose text mixes quotes, separators, line breaks,
    # blanks and non-ASCII letters, with empty text and nulls.
    rows = [(i, name, phone) for i, (name, phone) in enumerate(values)]
    original = spark.createDataFrame(rows, RAW_SCHEMAS["shippers"])
    path = tempfile.mkdtemp(prefix="ledgerview-csv-") + "/shippers"
    write_csv_table(original, path)
    back = read_csv_table(spark, path, "shippers")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_files_without_line_breaks_are_split_across_tasks(spark):
    # Made-up order lines: enough rows that one file spans several splits.
    rows = [
        (i, i % 7, 1.25, i % 50, 0.05, dt.datetime(1997, 1, 1 + i % 28))
        for i in range(20_000)
    ]
    original = spark.createDataFrame(rows, RAW_SCHEMAS["orderdetails"]).coalesce(1)
    path = tempfile.mkdtemp(prefix="ledgerview-csv-") + "/lines"
    write_csv_table(original, path)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        split = read_csv_table(spark, path, "orderdetails", line_breaks=False)
        whole = read_csv_table(spark, path, "orderdetails", line_breaks=True)
        assert split.rdd.getNumPartitions() > 1
        assert whole.rdd.getNumPartitions() > 1
        for read in (split, whole):
            diff = roundtrip_differences("orderdetails", original, read).collect()[0]
            assert (diff.rows_read, diff.mismatched_rows) == (len(rows), 0)
    finally:
        spark.conf.set(key, before)


def test_a_line_break_breaks_the_no_line_break_promise_visibly(spark):
    folder = tempfile.mkdtemp(prefix="ledgerview-csv-")
    with open(os.path.join(folder, "shippers.csv"), "w") as f:
        f.write('shipperid,companyname,phone\n1,"Fast\nFreight",\n2,"Slow","1"\n')
    whole = read_csv_table(spark, folder, "shippers")
    assert sorted(map(tuple, whole.collect())) == [(1, "Fast\nFreight", None), (2, "Slow", "1")]
    split = read_csv_table(spark, folder, "shippers", malformed="keep", line_breaks=False)
    bad = sorted(r[CORRUPT_COLUMN] for r in split.collect() if r[CORRUPT_COLUMN] is not None)
    assert bad == ['1,"Fast', 'Freight",']
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "shippers", line_breaks=False).collect()


def test_large_quoted_files_are_read_in_parts(spark, tmp_path):
    """Made-up shippers whose names hold line breaks, quotes and one very long text, as one file of many parts."""
    names = ['plain', 'two\nlines', 'a "b"\n\n"c", d', '"', '\n', '', None, 'x' * 3000 + '\n' * 3000 + '"\n' * 500]
    rows = [(i, names[i % 8 if i % 97 else 7], None if i % 3 else "") for i in range(1000)]
    df = spark.createDataFrame(rows, "shipperid int, companyname string, phone string")
    path = str(tmp_path / "shippers")
    write_csv_table(df.coalesce(1), path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    read = read_csv_table(session, path, "shippers").select(*df.columns)
    assert sorted(map(tuple, read.collect())) == rows
    assert read.rdd.getNumPartitions() > 20
