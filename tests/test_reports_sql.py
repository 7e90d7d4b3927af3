"""The jobs agree with their reference SQL, run by DuckDB on the same tables.

Checked on the regular sf0.01 tables and on the odd tables, which add nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, duck_rows, rows_of, tables_dir
from ledgerview import jobs
from ledgerview.plans import reference_sql, reference_sql_names

NAMES = [name for name in reference_sql_names() if hasattr(jobs, name)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, folder):
    path = tables_dir(folder)
    actual = rows_of(getattr(jobs, name)(spark, path))
    expected = duck_rows(duck_for(path), reference_sql(name))
    assert_same_rows(actual, expected)


def test_report_columns_follow_the_published_order(spark):
    df = jobs.invoices(spark, tables_dir("sf0.001"))
    assert df.columns[:3] == ["shipname", "shipaddress", "shipcity"]
    assert df.columns[-2:] == ["extendedprice", "freight"]
    types = dict(df.dtypes)
    assert types["extendedprice"] == "decimal(38,4)"
    assert types["unitprice"] == "decimal(12,2)"
    assert types["discount"] == "decimal(4,2)"
    assert types["orderdate"] == "date"
