"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder of raw extracts, one ``<table>.parquet`` or ``<table>.csv`` each,
read with the declared schemas. Report jobs use the default parameters (year
1997, threshold 2500); the underlying functions in ``ledgerview.plans`` take
them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerview.operators import arrivals, conform, latest, quality
from ledgerview.plans import accounts, baskets, catalog, history, planning, publish, reports, staff, stock, trends
from ledgerview.session import new_work_folder
from ledgerview.sinks import incremental
from ledgerview.sources import tables
from ledgerview.sources.tables import read_table
from ledgerview.streaming import keyed_results


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# --- reports ------------------------------------------------------------------


def customers_suppliers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_suppliers_by_city(
        _t(spark, folder, "customers"), _t(spark, folder, "suppliers")
    )


def alphabetical_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alphabetical_products(
        _t(spark, folder, "products"), _t(spark, folder, "categories")
    )


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_products(_t(spark, folder, "products"))


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_with_customers(
        _t(spark, folder, "customer_orders"), _t(spark, folder, "customers")
    )


def products_above_average_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_above_average_price(_t(spark, folder, "products"))


def average_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_list_price(_t(spark, folder, "products"))


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_by_category(
        _t(spark, folder, "products"), _t(spark, folder, "categories")
    )


def products_to_reorder(spark: SparkSession, folder: str) -> DataFrame:
    return stock.products_to_reorder(
        _t(spark, folder, "products"),
        _t(spark, folder, "categories"),
        _t(spark, folder, "suppliers"),
    )


def quarterly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_orders(
        _t(spark, folder, "customers"), _t(spark, folder, "customer_orders")
    )


def _invoice_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        _t(spark, folder, name)
        for name in (
            "orderdetails",
            "customer_orders",
            "customers",
            "employees",
            "products",
            "shippers",
        )
    ]


def invoices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoices(*_invoice_inputs(spark, folder))


def order_details_extended(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_details_extended(
        _t(spark, folder, "orderdetails"), _t(spark, folder, "products")
    )


def order_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_subtotals(_t(spark, folder, "orderdetails"))


def _sales_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        _t(spark, folder, name)
        for name in ("orderdetails", "customer_orders", "products", "categories")
    ]


def product_sales_for_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_for_year(*_sales_inputs(spark, folder))


def category_sales_for_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales_for_year(*_sales_inputs(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(*_sales_inputs(spark, folder))


def sales_totals_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_totals_by_amount(
        _t(spark, folder, "orderdetails"),
        _t(spark, folder, "customer_orders"),
        _t(spark, folder, "customers"),
    )


def sales_summary_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_summary_by_quarter(
        _t(spark, folder, "orderdetails"), _t(spark, folder, "customer_orders")
    )


def sales_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_summary_by_year(
        _t(spark, folder, "orderdetails"), _t(spark, folder, "customer_orders")
    )


# --- staging, current state and integrity ---------------------------------------


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_orders(_t(spark, folder, "customer_orders"))


def conform_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_order_lines(_t(spark, folder, "orderdetails"))


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return latest.current_orders(_t(spark, folder, "customer_orders"))


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return latest.current_order_lines(_t(spark, folder, "orderdetails"))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_history(_t(spark, folder, "customer_orders"))


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_inputs(
        *[
            _t(spark, folder, name)
            for name in (
                "customers",
                "products",
                "categories",
                "suppliers",
                "customer_orders",
                "orderdetails",
                "employees",
                "shippers",
            )
        ]
    )


def quarantine_bad_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store failing lines with their reason apart from the usable ones; return the failing."""
    quarantined, _ = quality.store_order_lines(
        _t(spark, folder, "orderdetails"),
        _t(spark, folder, "customer_orders"),
        _t(spark, folder, "products"),
        new_work_folder(spark, "checked-order-lines"),
    )
    return quarantined


def late_extract_report(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.late_extracts(
        _t(spark, folder, "customer_orders"), _t(spark, folder, "orderdetails")
    )


# --- employees ------------------------------------------------------------------


def employee_territories_list(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_territories_list(
        _t(spark, folder, "employees"),
        _t(spark, folder, "employee_territories"),
        _t(spark, folder, "territories"),
    )


def employee_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_reporting_chain(_t(spark, folder, "employees"))


# --- multi-year summaries and invoice roll-ups ------------------------------------


def sales_by_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_category_by_year(*_sales_inputs(spark, folder))


def product_sales_by_ship_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_sales_by_ship_year(*_sales_inputs(spark, folder))


def category_sales_by_ship_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_sales_by_ship_year(*_sales_inputs(spark, folder))


def sales_by_supplier_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_supplier_year(
        _t(spark, folder, "orderdetails"),
        _t(spark, folder, "customer_orders"),
        _t(spark, folder, "products"),
        _t(spark, folder, "suppliers"),
    )


def shipped_sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shipped_sales_by_quarter(
        _t(spark, folder, "orderdetails"), _t(spark, folder, "customer_orders")
    )


def shipped_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shipped_sales_by_year(
        _t(spark, folder, "orderdetails"), _t(spark, folder, "customer_orders")
    )


def large_orders_by_ship_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.large_orders_by_ship_year(
        _t(spark, folder, "orderdetails"),
        _t(spark, folder, "customer_orders"),
        _t(spark, folder, "customers"),
    )


def invoice_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return trends.invoice_order_totals(*_invoice_inputs(spark, folder))


def sales_by_employee_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_employee_year(*_invoice_inputs(spark, folder))


def sales_by_customer_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_customer_year(*_invoice_inputs(spark, folder))


def employee_territory_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.employee_territory_sales(
        *_invoice_inputs(spark, folder),
        _t(spark, folder, "employee_territories"),
        _t(spark, folder, "territories"),
    )


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return trends.customer_activity(
        _t(spark, folder, "customer_orders"), _t(spark, folder, "customers")
    )


def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.customer_accounts(
        *(_t(spark, folder, name) for name in ("customers", "customer_orders", "orderdetails"))
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, folder, "orderdetails"), _t(spark, folder, "products"))


def category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.category_sales_forecast(*_sales_inputs(spark, folder))


def regional_sales_allocation(spark: SparkSession, folder: str) -> DataFrame:
    coverage = (_t(spark, folder, name) for name in ("employee_territories", "territories", "regions"))
    return planning.regional_sales_allocation(*_invoice_inputs(spark, folder), *coverage)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_retention(
        _t(spark, folder, "customer_orders"), _t(spark, folder, "customers")
    )


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_country_year(*_invoice_inputs(spark, folder))


def top_products_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_products_by_category_year(*_sales_inputs(spark, folder))


def late_shipments_by_shipper_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.late_shipments_by_shipper_year(
        _t(spark, folder, "customer_orders"), _t(spark, folder, "shippers")
    )


def approx_distinct_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_distinct_customers_by_year(_t(spark, folder, "customer_orders"))


def approx_subtotal_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_subtotal_quantiles_by_year(
        _t(spark, folder, "orderdetails"), _t(spark, folder, "customer_orders")
    )


# --- publishing -----------------------------------------------------------------


def _report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in publish.REPORT_INPUTS}


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report job into fresh tables below the checkpoint folder."""
    root = new_work_folder(spark, "publish")
    return publish.publish_reports(spark, _report_tables(spark, folder), root)


def publish_reports_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports as catalog tables for 1997, then 1998; totals of each table."""
    root = new_work_folder(spark, "catalog")
    names = catalog.publish_to_catalog(spark, _report_tables(spark, folder), root, (1997, 1998))
    return catalog.catalog_totals(spark, names)


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sales of each report over a folder of extracts."""
    return publish.report_totals(_report_tables(spark, folder))


def serving_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and reload every serving table below a fresh publishing folder."""
    root = new_work_folder(spark, "refresh")
    return publish.serving_full_refresh(spark, _report_tables(spark, folder), root)


def serving_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return publish.serving_key_collisions(_report_tables(spark, folder))


def report_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return publish.report_totals_reconciliation(_report_tables(spark, folder))


def serving_conform_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return publish.serving_conform_products_by_category(
        _t(spark, folder, "products"), _t(spark, folder, "categories")
    )


def keyed_upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order extracts day by day into a fresh keyed table."""
    path = new_work_folder(spark, "keyed-orders")
    return incremental.apply_load_days(spark, _t(spark, folder, "customer_orders"), path).read()


# --- streaming ------------------------------------------------------------------
# A stream needs a pattern to read a table kept as one file; the set of one letter
# matches that table alone and not tables whose names begin alike.


def stream_order_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_results.stream_order_subtotals(
        spark, f"{folder}/orderdetails.parque[t]", new_work_folder(spark, "stream-subtotals")
    )


def stream_current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_results.stream_current_order_lines(
        spark, f"{folder}/orderdetails.parque[t]", new_work_folder(spark, "stream-lines")
    )


def stream_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_results.stream_orders_upsert(
        spark, f"{folder}/customer_orders.parque[t]", new_work_folder(spark, "stream-orders")
    )


def stream_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_results.stream_sales_by_category(
        spark,
        f"{folder}/orderdetails.parque[t]",
        _t(spark, folder, "customer_orders"),
        _t(spark, folder, "products"),
        _t(spark, folder, "categories"),
        new_work_folder(spark, "stream-sales"),
    )


# --- loading --------------------------------------------------------------------


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register every declared table of a folder as a view; one row per table."""
    return tables.load_summary(spark, tables.load_folder(spark, folder))
