"""Physical plans: no pair-producing joins, no Python in the data path, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from conftest import tables_dir
from ledgerview import jobs

LAZY_JOBS = [
    "customers_suppliers_by_city",
    "alphabetical_products",
    "current_products",
    "orders_with_customers",
    "products_above_average_price",
    "average_list_price",
    "products_by_category",
    "quarterly_orders",
    "invoices",
    "order_details_extended",
    "order_subtotals",
    "product_sales_for_year",
    "category_sales_for_year",
    "sales_by_category",
    "sales_totals_by_amount",
    "sales_summary_by_quarter",
    "sales_summary_by_year",
    "conform_orders",
    "conform_order_lines",
    "current_orders",
    "current_order_lines",
    "validate_inputs",
    "employee_territories_list",
    "sales_by_category_by_year",
    "product_sales_by_ship_year",
    "category_sales_by_ship_year",
    "shipped_sales_by_quarter",
    "shipped_sales_by_year",
    "large_orders_by_ship_year",
    "invoice_order_totals",
    "sales_by_employee_year",
    "sales_by_customer_year",
    "sales_by_country_year",
    "top_products_by_category_year",
    "late_shipments_by_shipper_year",
    "employee_territory_sales",
    "late_extract_report",
    "sales_by_supplier_year",
    "products_to_reorder",
    "customer_activity",
    "approx_distinct_customers_by_year",
    "approx_subtotal_quantiles_by_year",
    "serving_key_collisions",
    "report_totals_reconciliation",
    "serving_conform_products_by_category",
]

FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "PythonUDF",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_pair_joins_or_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_order_year_reaches_the_scan(spark):
    plan = _plan(jobs.sales_by_category(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(orderdate,1997-01-01T00:00)" in plan


def test_ship_year_reaches_the_scan(spark):
    plan = _plan(jobs.product_sales_for_year(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(shippeddate,1997-01-01T00:00)" in plan


def test_scans_read_only_the_columns_used(spark):
    plan = _plan(jobs.current_products(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<productid:bigint,productname:string,discontinued:int>" in plan
    plan = _plan(jobs.order_subtotals(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<orderid:bigint,unitprice:double,quantity:int,discount:double>" in plan


def test_hot_product_is_aggregated_before_the_product_lookup(spark):
    plan = _plan(jobs.product_sales_for_year(spark, tables_dir("sf0.001")))
    # In the plan tree a join's inputs are printed below it: the partial sum
    # keyed by product must sit below the join to products.
    partial = re.search(r"HashAggregate\(keys=\[productid#\d+L\], functions=\[partial_sum", plan)
    assert partial is not None
    assert partial.start() > plan.index("BroadcastHashJoin [productid")


def test_repartitioned_inputs_give_the_same_reports(spark):
    from ledgerview.plans import reports
    from ledgerview.sources.tables import read_table

    path = tables_dir("odd")
    lines = read_table(spark, path, "orderdetails")
    orders = read_table(spark, path, "customer_orders")
    products = read_table(spark, path, "products")
    categories = read_table(spark, path, "categories")
    base = reports.sales_by_category(lines, orders, products, categories)
    shuffled = reports.sales_by_category(
        lines.repartition(13), orders.repartition(7, "customerid"), products, categories
    )
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_top_products_limit_each_group_before_the_shuffle(spark):
    plan = _plan(jobs.top_products_by_category_year(spark, tables_dir("sf0.001")))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:]
    assert "Exchange hashpartitioning(year" in plan


def test_staged_orders_and_lines_join_without_a_shuffle(spark):
    import tempfile

    from ledgerview.plans import reports
    from ledgerview.sinks.staging import staged_by_order
    from ledgerview.sources.tables import read_table

    path = tables_dir("sf0.001")
    names = ["orderdetails", "customer_orders", "customers", "employees", "products", "shippers"]
    tables = {n: read_table(spark, path, n) for n in names}
    with staged_by_order(spark, tables, tempfile.mkdtemp(prefix="ledgerview-stage-"), stage=True) as t:
        staged = reports.invoices(*[t[n] for n in names])
        plan = _plan(staged)
        assert "hashpartitioning(orderid" not in plan
        plain = reports.invoices(*[tables[n] for n in names])
        assert staged.exceptAll(plain).count() == 0 and plain.exceptAll(staged).count() == 0
    assert spark.catalog.listTables() == []


def _order_scan_columns(plan: str) -> set[str]:
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*customer_orders", plan)
    return {name.split("#")[0] for name in scan.group(1).split(",")}


def test_current_rows_read_only_the_order_columns_used(spark):
    plan = _plan(jobs.customer_activity(spark, tables_dir("sf0.001")))
    assert _order_scan_columns(plan) == {"orderid", "customerid", "orderdate", "shippeddate", "loadedat"}
    plan = _plan(jobs.late_shipments_by_shipper_year(spark, tables_dir("sf0.001")))
    assert _order_scan_columns(plan) == {"orderid", "shipvia", "requireddate", "shippeddate", "loadedat"}


def test_load_and_customer_lists_do_not_depend_on_input_partitioning(spark):
    from ledgerview.operators.arrivals import late_extracts
    from ledgerview.plans import trends
    from ledgerview.sources.tables import read_table

    path = tables_dir("odd")
    orders = read_table(spark, path, "customer_orders")
    lines = read_table(spark, path, "orderdetails")
    customers = read_table(spark, path, "customers")
    pairs = [
        (late_extracts(orders, lines), late_extracts(orders.repartition(5), lines.repartition(11, "productid"))),
        (
            trends.customer_activity(orders, customers),
            trends.customer_activity(orders.repartition(9, "customerid"), customers.repartition(3)),
        ),
    ]
    for base, shuffled in pairs:
        assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_late_extracts_shuffle_lines_once_and_count_days_partially(spark):
    plan = _plan(jobs.late_extract_report(spark, tables_dir("sf0.001")))
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # Lines and the per-order days meet in one join by order id; the per-day
    # counts are combined before the only other shuffle.
    assert sorted(shuffles) == ["load_day", "orderid", "orderid"]
    final = plan.index("Exchange hashpartitioning(load_day")
    assert "partial_sum" in plan[final:]


def test_supplier_sales_sum_products_before_the_product_lookup(spark):
    plan = _plan(jobs.sales_by_supplier_year(spark, tables_dir("sf0.001")))
    partial = re.search(r"HashAggregate\(keys=\[productid#\d+L, year#\d+\], functions=\[partial_sum", plan)
    assert partial is not None
    assert partial.start() > plan.index("BroadcastHashJoin [productid")
