"""The report job: publishing, resuming after a stop, full refresh, key checks."""

from __future__ import annotations

import tempfile

import pytest

from conftest import duck_for, tables_dir
from ledgerview import jobs
from ledgerview.plans import reference_sql
from ledgerview.plans.publish import (
    REPORT_INPUTS,
    computed_reports,
    publish_changes,
    publish_reports,
    report_builders,
    report_store,
    resume_publish,
    serving_full_refresh,
)
from ledgerview.sinks.keyed import upsert
from ledgerview.sinks.serving import SERVING_SPECS, SPECS_BY_REPORT, serving_table, warehouse_table
from ledgerview.sources.files import list_children
from ledgerview.sources.tables import read_table

FOLDER = "sf0.001"


def _tables(spark, folder=FOLDER):
    return {name: read_table(spark, tables_dir(folder), name) for name in REPORT_INPUTS}


def _expected_profiles(folder: str) -> dict[str, tuple[int, int, int]]:
    """(report rows, distinct non-null keys, rows with a null key) per serving table."""
    con = duck_for(tables_dir(folder))
    out = {}
    for spec in SERVING_SPECS:
        nulls = " OR ".join(f"{k} IS NULL" for k in spec.key)
        keys = ", ".join(spec.key)
        sql = (
            f"SELECT count(*), count(DISTINCT ({keys})) FILTER (WHERE NOT ({nulls})), "
            f"count(*) FILTER (WHERE {nulls}) FROM ({reference_sql(spec.report)})"
        )
        out[spec.serving_table] = tuple(con.execute(sql).fetchone())
    return out


def _state(spark, root):
    """Contents of every warehouse and serving table, as sorted row lists."""
    state = {}
    for spec in SERVING_SPECS:
        for kind, table in (("warehouse", warehouse_table(spark, root, spec)),
                            ("serving", serving_table(spark, root, spec))):
            state[(kind, spec.report)] = sorted(
                (tuple(map(repr, r)) for r in table.read().collect())
            )
    return state


@pytest.fixture(scope="module")
def clean_run(spark):
    root = tempfile.mkdtemp(prefix="ledgerview-publish-")
    summary = {r.table_name: r for r in publish_reports(spark, _tables(spark), root).collect()}
    return root, summary


def test_sales_reports_of_a_run_share_one_pass_over_the_lines(spark):
    root = tempfile.mkdtemp(prefix="ledgerview-shared-")
    with report_store(spark, _tables(spark), root, [1997]) as store:
        for name in ("product_sales_for_year", "sales_by_category"):
            report = report_builders(1997)[name](store.inputs(name), {})
            read = " ".join(report.inputFiles())
            assert "products" in read
            assert "orderdetails" not in read and "customer_orders" not in read
    assert list_children(spark, f"{root}/_staged") == []


def test_serving_tables_hold_one_row_per_key_with_serving_types(spark, clean_run):
    root, summary = clean_run
    for spec in SERVING_SPECS:
        table = serving_table(spark, root, spec).read()
        assert table.schema == spec.schema
        assert table.count() == summary[spec.serving_table].served_rows
        assert table.select(*spec.key).distinct().count() == table.count()
    served = serving_table(spark, root, SPECS_BY_REPORT["order_details_extended"]).read()
    lines = jobs.order_details_extended(spark, tables_dir(FOLDER))
    best = (
        lines.groupBy("orderid", "productid")
        .agg({"unitprice": "max"})
        .withColumnRenamed("max(unitprice)", "best")
    )
    assert served.join(best, ["orderid", "productid"]).where("unitprice <> best").count() == 0


def test_warehouse_tables_equal_the_reports(spark, clean_run):
    root, _ = clean_run
    for spec in SERVING_SPECS:
        stored = warehouse_table(spark, root, spec).read()
        report = getattr(jobs, spec.report)(spark, tables_dir(FOLDER))
        assert stored.exceptAll(report).count() == 0
        assert report.exceptAll(stored).count() == 0


class _Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after, staged", [(1, False), (8, True), (17, False), (31, False)])
def test_resume_after_a_stop_equals_a_clean_run(spark, clean_run, stop_after, staged):
    clean_root, clean_summary = clean_run
    root = tempfile.mkdtemp(prefix="ledgerview-resume-")
    writes = []

    def stop(kind, name):
        writes.append(name)
        if len(writes) == stop_after:
            raise _Stop

    with pytest.raises(_Stop):
        publish_reports(spark, _tables(spark), root, on_commit=stop, stage_orders=staged)
    assert spark.catalog.listTables() == []
    summary = {r.table_name: r for r in resume_publish(spark, _tables(spark), root).collect()}
    assert summary == clean_summary
    assert _state(spark, root) == _state(spark, clean_root)
    # a second resume is a no-op
    before = {spec.serving_table: serving_table(spark, root, spec).current() for spec in SERVING_SPECS}
    resume_publish(spark, _tables(spark), root)
    after = {spec.serving_table: serving_table(spark, root, spec).current() for spec in SERVING_SPECS}
    assert before == after


def test_full_refresh_drops_stale_rows(spark, clean_run):
    _, summary = clean_run
    root = tempfile.mkdtemp(prefix="ledgerview-refresh-")
    publish_reports(spark, _tables(spark), root)
    spec = SPECS_BY_REPORT["current_products"]
    stale = spark.createDataFrame([(10**15, "since discontinued")], "productid bigint, productname string")
    upsert(serving_table(spark, root, spec), stale, spec.key, "stale-load")
    assert serving_table(spark, root, spec).read().count() == summary["product_list"].served_rows + 1
    result = serving_full_refresh(spark, _tables(spark), root)
    assert result.inputFiles() == []  # the rows were counted while they were written
    refreshed = {r.table_name: r.served_rows for r in result.collect()}
    assert refreshed == {name: row.served_rows for name, row in summary.items()}
    assert refreshed == {s.serving_table: serving_table(spark, root, s).read().count() for s in SERVING_SPECS}
    assert serving_table(spark, root, spec).read().where("productid = 1000000000000000").count() == 0


def test_published_tables_are_readable_by_name(spark, clean_run):
    from ledgerview.plans.publish import published_tables

    root, summary = clean_run
    tables = published_tables(spark, root)
    assert tables["current_product_list"].count() == summary["product_list"].warehouse_rows
    assert tables["serving_product_list"].count() == summary["product_list"].served_rows
    assert len(tables) == 32


def test_a_second_load_tells_inserted_replaced_and_kept_keys(spark):
    tables = _tables(spark)
    loads = {
        name: {t: tables[t].where(condition) for t in ("customer_orders", "orderdetails")}
        for name, condition in (("first", "orderid % 3 != 0"), ("second", "orderid % 3 != 1"))
    }
    root = tempfile.mkdtemp(prefix="ledgerview-changes-")
    keys = {}
    for name, changed in loads.items():
        publish_reports(spark, tables | changed, root, run_id=name)
        for report, df in computed_reports(tables | changed).items():
            rows = df.select(*SPECS_BY_REPORT[report].key).collect()
            keys[name, report] = {tuple(r) for r in rows if None not in tuple(r)}
    got = {r.table_name: tuple(r)[1:] for r in publish_changes(spark, root, "second").collect()}
    for spec in SERVING_SPECS:
        old, new = keys["first", spec.report], keys["second", spec.report]
        expected = (len(new - old), len(new & old), len(old - new), len(new | old))
        assert got[spec.serving_table] == expected, spec.report
        assert serving_table(spark, root, spec).read().count() == expected[-1]
