"""Jobs without an exact SQL statement, checked against brute-force answers."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import duck_for, tables_dir
from ledgerview import jobs
from ledgerview.operators.hierarchy import management_chains
from ledgerview.operators.quality import split_order_lines
from ledgerview.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder):
    got = jobs.approx_distinct_customers_by_year(spark, tables_dir(folder)).toPandas()
    exact = duck_for(tables_dir(folder)).execute(
        "SELECT year(orderdate) AS year, count(*) AS n, count(DISTINCT customerid) AS d "
        "FROM customer_orders GROUP BY 1"
    ).df()
    merged = got.merge(exact, on="year")
    assert len(merged) == len(exact) == len(got)
    assert (merged["exact_rows"] == merged["n"]).all()
    assert ((merged["approx_customers"] - merged["d"]).abs() <= 0.05 * merged["d"]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subtotal_quantiles_have_the_promised_rank(spark, folder):
    got = jobs.approx_subtotal_quantiles_by_year(spark, tables_dir(folder)).toPandas()
    rows = jobs.sales_summary_by_quarter(spark, tables_dir(folder)).toPandas()
    rows = rows[rows["subtotal"].notna()]
    rows["year"] = pd.to_datetime(rows["shippeddate"]).dt.year
    assert sorted(got["ship_year"]) == sorted(rows["year"].unique())
    for _, r in got.iterrows():
        values = sorted(float(v) for v in rows.loc[rows["year"] == r["ship_year"], "subtotal"])
        n = len(values)
        assert r["order_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            low = sum(1 for x in values if x < v)
            high = sum(1 for x in values if x <= v)
            # some rank of v among equal values lies within 0.01 n of q n
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def _brute_chains(rows):
    parent = {e: m for e, m in rows}
    out = {}
    for e, _ in rows:
        chain, seen, cur = [], {e}, parent.get(e)
        cyclic = False
        while cur is not None and cur in parent:
            if cur in seen:
                cyclic = True
                break
            chain.append(cur)
            seen.add(cur)
            cur = parent[cur]
        if cyclic:
            out[e] = (None, None, None)
        else:
            out[e] = (len(chain), chain[-1] if chain else e, tuple(chain))
    return out


def test_reporting_chain_matches_brute_force_on_the_tables(spark):
    employees = read_table(spark, tables_dir("odd"), "employees")
    got = {
        r.employeeid: (r.depth, r.top_employeeid, tuple(r.chain) if r.chain is not None else None)
        for r in management_chains(employees).collect()
    }
    rows = [(r.employeeid, r.reportsto) for r in employees.collect()]
    assert got == _brute_chains(rows)


def test_reporting_chain_with_cycles_and_dangling_managers(spark):
    rows = [
        (1, None),  # top
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (6, 5),
        (7, 6),
        (8, 7),
        (9, 8),
        (10, 99),  # manager not on file
        (11, 12),  # 11 and 12 manage each other
        (12, 11),
        (13, 11),  # leads into the cycle
        (14, 14),  # manages itself
        (15, 10),
    ]
    df = spark.createDataFrame(rows, "employeeid bigint, reportsto bigint")
    got = {
        r.employeeid: (r.depth, r.top_employeeid, tuple(r.chain) if r.chain is not None else None)
        for r in management_chains(df).collect()
    }
    assert got == _brute_chains(rows)
    assert got[9] == (8, 1, (8, 7, 6, 5, 4, 3, 2, 1))
    assert got[15] == (1, 10, (10,))
    assert got[13] == (None, None, None)


@pytest.mark.parametrize("folder", ["odd"])
def test_quarantine_and_remaining_lines_partition_the_input(spark, folder):
    path = tables_dir(folder)
    lines = read_table(spark, path, "orderdetails")
    bad, good = split_order_lines(
        lines, read_table(spark, path, "customer_orders"), read_table(spark, path, "products")
    )
    total = lines.count()
    assert bad.count() + good.count() == total
    assert good.unionByName(bad.drop("reason")).exceptAll(lines).count() == 0
    assert lines.exceptAll(good.unionByName(bad.drop("reason"))).count() == 0
