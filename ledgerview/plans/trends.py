"""Multi-year summaries and invoice roll-ups for dashboards.

The yearly reports of ``plans.reports`` answer one year at a time; these
compute every year in one pass, and add the quarter and year summaries and
invoice headers that the report names promise. They reuse the same building
blocks, so for any single year the rows equal the per-year report.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.functions import (
    calendar_date,
    calendar_quarter,
    calendar_year,
    full_name,
    line_amount,
    money,
    sum_amount,
)
from ledgerview.operators.joins import dealt_by, join_lookup
from ledgerview.operators.latest import current_orders
from ledgerview.plans.reports import (
    DEFAULT_THRESHOLD,
    _named_product_sales,
    order_copies,
    order_subtotals,
    product_sales_of_orders,
    sales_summary_by_quarter,
)
from ledgerview.schemas import AMOUNT


def sales_by_category_by_year(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sales per order year, category id, category name and product name."""
    copies = order_copies(
        orders, F.col("orderdate").isNotNull(), calendar_year("orderdate").alias("year")
    )
    per_product = product_sales_of_orders(lines, copies, "year")
    return _named_product_sales(
        per_product,
        products,
        categories,
        ["categoryid", "categoryname", "productname"],
        "productsales",
        group_by=("year",),
    ).select("year", "categoryid", "categoryname", "productname", "productsales")


def product_sales_by_ship_year(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sales per ship year, category name and product name."""
    copies = order_copies(
        orders,
        F.col("shippeddate").isNotNull(),
        calendar_year("shippeddate").alias("year"),
    )
    per_product = product_sales_of_orders(lines, copies, "year")
    return _named_product_sales(
        per_product,
        products,
        categories,
        ["categoryname", "productname"],
        "productsales",
        group_by=("year",),
    ).select("year", "categoryname", "productname", "productsales")


def category_sales_by_ship_year(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sales per ship year and category name."""
    return (
        product_sales_by_ship_year(lines, orders, products, categories)
        .groupBy("year", "categoryname")
        .agg(F.sum("productsales").cast(AMOUNT).alias("categorysales"))
    )


def sales_by_supplier_year(
    lines: DataFrame, orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Sales per order year and supplier of the products sold.

    Lines count as in ``sales_by_category_by_year``: every order row with an
    order date weights its lines, and lines whose product is not on file are
    left out. ``products`` is the number of the supplier's products sold in
    the year. Products without a supplier form a null-supplier group, and a
    supplier id that is not on file keeps a null ``suppliername``.
    Sales are summed per product and year before any lookup, so a best-selling
    product never gathers its lines in one task.
    """
    copies = order_copies(
        orders, F.col("orderdate").isNotNull(), calendar_year("orderdate").alias("year")
    )
    per_product = product_sales_of_orders(lines, copies, "year")
    supplied = join_lookup(per_product, products.select("productid", "supplierid"), "productid")
    per_supplier = supplied.groupBy("year", "supplierid").agg(
        F.count(F.lit(1)).alias("products"), F.sum("sales").cast(AMOUNT).alias("sales")
    )
    names = suppliers.select("supplierid", F.col("companyname").alias("suppliername"))
    return join_lookup(per_supplier, names, "supplierid", how="left").select(
        "year", "supplierid", "suppliername", "products", "sales"
    )


def shipped_sales_by_quarter(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipped order rows and their subtotals per ship year and quarter."""
    rows = sales_summary_by_quarter(lines, orders)
    return rows.groupBy(
        calendar_year("shippeddate").alias("ship_year"),
        calendar_quarter("shippeddate").alias("ship_quarter"),
    ).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("subtotal").cast(AMOUNT).alias("sales"),
    )


def shipped_sales_by_year(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipped order rows and their subtotals per ship year."""
    rows = sales_summary_by_quarter(lines, orders)
    return rows.groupBy(calendar_year("shippeddate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("subtotal").cast(AMOUNT).alias("sales"),
    )


def large_orders_by_ship_year(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    threshold: Decimal | int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Shipped orders with a known customer and a subtotal above ``threshold``."""
    large = order_subtotals(lines).where(F.col("subtotal") > F.lit(Decimal(threshold)))
    shipped = orders.where(F.col("shippeddate").isNotNull()).select(
        "orderid", "customerid", calendar_date("shippeddate").alias("shippeddate")
    )
    named = join_lookup(shipped, customers.select("customerid", "companyname"), "customerid")
    return named.join(large, "orderid").select(
        calendar_year("shippeddate").alias("ship_year"),
        F.col("subtotal").alias("saleamount"),
        "orderid",
        "companyname",
        "shippeddate",
    )


# --- invoice roll-ups -----------------------------------------------------------


def invoiced_orders(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    shippers: DataFrame,
) -> DataFrame:
    """Order rows that appear on invoices, with their invoice line totals.

    Equivalent to aggregating the invoice lines per order row, but computed
    the other way round: lines with a known product are summed per order
    first (map-side, before any shuffle), and only then joined to the order
    rows that match a customer, a salesperson and a shipper. Each order row
    carries ``lines`` (its invoice line count) and ``goods`` (the exact sum
    of their amounts); repeated order rows each carry the full totals, just
    as each repeat multiplies the invoice lines.
    """
    known_lines = join_lookup(
        lines.select("orderid", "productid", line_amount().alias("amount")),
        products.select("productid"),
        "productid",
        how="left_semi",
    )
    per_order = known_lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("lines"), sum_amount("amount").alias("goods")
    )
    order_side = orders.select(
        "orderid",
        "customerid",
        "employeeid",
        "shipvia",
        calendar_date("orderdate").alias("orderdate"),
        money("freight").alias("freight"),
    )
    customer = customers.select(
        "customerid", F.col("companyname").alias("customername"), "country"
    )
    salesperson = employees.select(
        "employeeid", full_name("firstname", "lastname").alias("salesperson")
    )
    shipper = shippers.select(F.col("shipperid").alias("shipvia"))
    order_side = join_lookup(order_side, customer, "customerid")
    order_side = join_lookup(order_side, salesperson, "employeeid")
    order_side = join_lookup(order_side, shipper, "shipvia", how="left_semi")
    return dealt_by(order_side, "orderid").join(per_order, "orderid")


def invoice_order_totals(*tables: DataFrame) -> DataFrame:
    """Invoice header per order: line count, goods, freight and amount due.

    Takes the six invoice inputs (lines, orders, customers, employees,
    products, shippers).
    """
    rolled = (
        invoiced_orders(*tables)
        .groupBy("orderid")
        .agg(
            F.min("customerid").alias("customerid"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("goods").cast(AMOUNT).alias("goods"),
            F.max("freight").alias("freight"),
        )
    )
    return rolled.select(
        "orderid",
        "customerid",
        "lines",
        "goods",
        "freight",
        (F.col("goods") + F.col("freight")).cast(AMOUNT).alias("total_due"),
    )


def sales_by_employee_year(*tables: DataFrame) -> DataFrame:
    """Invoiced sales per salesperson and order year."""
    return (
        invoiced_orders(*tables)
        .groupBy("employeeid", "salesperson", calendar_year("orderdate").alias("year"))
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("goods").cast(AMOUNT).alias("sales"),
        )
        .select("employeeid", "salesperson", "year", "lines", "sales")
    )


def sales_by_customer_year(*tables: DataFrame) -> DataFrame:
    """Invoiced sales per customer and order year, with distinct orders."""
    return (
        invoiced_orders(*tables)
        .groupBy("customerid", "customername", calendar_year("orderdate").alias("year"))
        .agg(
            F.count_distinct("orderid").alias("orders"),
            F.sum("goods").cast(AMOUNT).alias("sales"),
        )
        .select("customerid", "customername", "year", "orders", "sales")
    )


def employee_territory_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    shippers: DataFrame,
    employee_territories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Invoiced sales per salesperson, territory region and order year.

    A salesperson's yearly invoiced sales (orders, lines and amount, as in
    ``sales_by_employee_year``) count in full in every region where they
    cover at least one territory on file; ``territories`` says how many.
    Sales of a salesperson who covers no territory on file keep a null
    region, so every invoiced line appears at least once; summing over
    regions counts a salesperson once per region covered.

    Sales are rolled up per salesperson and year before they meet the small
    coverage table, so the territory fan-out never touches invoice rows.
    """
    per_employee = (
        invoiced_orders(lines, orders, customers, employees, products, shippers)
        .groupBy("employeeid", "salesperson", calendar_year("orderdate").alias("year"))
        .agg(
            F.count_distinct("orderid").alias("orders"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("goods").cast(AMOUNT).alias("sales"),
        )
    )
    pairs = employee_territories.select("employeeid", "territoryid").distinct()
    coverage = (
        join_lookup(pairs, territories.select("territoryid", "regionid"), "territoryid")
        .groupBy("employeeid", "regionid")
        .agg(F.count_distinct("territoryid").alias("territories"))
    )
    return join_lookup(per_employee, coverage, "employeeid", how="left").select(
        "employeeid",
        "salesperson",
        "regionid",
        F.coalesce(F.col("territories"), F.lit(0)).cast("bigint").alias("territories"),
        "year",
        "orders",
        "lines",
        "sales",
    )


def customer_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer on file with the activity of its orders.

    Uses the current row of each order (latest load), so an order loaded
    open and again shipped counts once, as shipped. ``first_order_day`` and
    ``last_order_day`` are calendar days; ``open_orders`` have no ship date
    yet. Customers without orders keep null days and zero counts; orders
    whose customer id matches no customer exactly are not listed (the input
    checks count them).

    Orders are counted per customer id before they meet the customer table,
    with partial counts combined map-side, so a large account that places a
    share of all orders costs one partial row per task. The customer join
    is then one row per customer on each side; adaptive execution may
    broadcast the counts when their measured size is small.
    """
    # Only the columns used enter the latest-row choice, so the scan and the
    # per-order struct stay narrow (rows that share an order id and load
    # time are alike, so the choice does not depend on the other columns).
    needed = orders.select("orderid", "loadedat", "customerid", "orderdate", "shippeddate")
    current = current_orders(needed).select(
        "customerid", calendar_date("orderdate").alias("orderday"), "shippeddate"
    )
    per_customer = current.groupBy("customerid").agg(
        F.min("orderday").alias("first_order_day"),
        F.max("orderday").alias("last_order_day"),
        F.count(F.lit(1)).alias("orders"),
        F.count("shippeddate").alias("shipped_orders"),
    )
    firms = customers.select("customerid", "companyname", "country")
    placed = F.coalesce(F.col("orders"), F.lit(0))
    shipped = F.coalesce(F.col("shipped_orders"), F.lit(0))
    return firms.join(per_customer, "customerid", "left").select(
        "customerid",
        "companyname",
        "country",
        "first_order_day",
        "last_order_day",
        placed.cast("bigint").alias("orders"),
        shipped.cast("bigint").alias("shipped_orders"),
        (placed - shipped).cast("bigint").alias("open_orders"),
    )


def sales_by_country_year(*tables: DataFrame) -> DataFrame:
    """Invoiced sales per customer country and order year.

    Counts the distinct customers and orders behind the sales; takes the six
    invoice inputs like ``invoice_order_totals``.
    """
    return (
        invoiced_orders(*tables)
        .groupBy("country", calendar_year("orderdate").alias("year"))
        .agg(
            F.count_distinct("customerid").alias("customers"),
            F.count_distinct("orderid").alias("orders"),
            F.sum("goods").cast(AMOUNT).alias("sales"),
        )
        .select("country", "year", "customers", "orders", "sales")
    )


def top_products_by_category_year(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    top: int = 5,
) -> DataFrame:
    """The ``top`` best-selling product names per category and order year.

    Ranks the rows of ``sales_by_category_by_year`` within each (year,
    category): highest sales first, ties by product name; products with no
    known amount are not ranked. Spark applies the limit per group before the
    shuffle as well as after it (a partial window group limit), so each task
    forwards at most ``top`` rows per category and year, however many
    products a category holds.
    """
    sales = sales_by_category_by_year(lines, orders, products, categories).where(
        F.col("productsales").isNotNull()
    )
    order = Window.partitionBy("year", "categoryid").orderBy(
        F.col("productsales").desc(), F.col("productname").asc()
    )
    return (
        sales.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("year", "categoryid", "categoryname", "rank", "productname", "productsales")
    )


def late_shipments_by_shipper_year(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Shipped orders and late shipments per shipper and ship year.

    Uses the current row of each order (latest load), so an order loaded open
    and again shipped counts once. An order is late when its ship date is
    after its required date; ``days_late`` sums and ``max_days_late`` takes
    the days late of the late orders. Orders with an unknown or missing
    shipper keep their ``shipvia`` with a null ``shippername``.
    """
    needed = orders.select("orderid", "loadedat", "shipvia", "requireddate", "shippeddate")
    shipped = current_orders(needed).where(F.col("shippeddate").isNotNull())
    late = F.datediff(calendar_date("shippeddate"), calendar_date("requireddate"))
    rows = shipped.select(
        calendar_year("shippeddate").alias("ship_year"), "shipvia", late.alias("late")
    )
    names = shippers.select(
        F.col("shipperid").alias("shipvia"), F.col("companyname").alias("shippername")
    )
    is_late = F.col("late") > 0
    return (
        join_lookup(rows, names, "shipvia", how="left")
        .groupBy("ship_year", "shipvia", "shippername")
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.count(F.when(is_late, F.lit(1))).alias("late_orders"),
            F.coalesce(F.sum(F.when(is_late, F.col("late"))), F.lit(0))
            .cast("bigint")
            .alias("days_late"),
            F.max(F.when(is_late, F.col("late"))).alias("max_days_late"),
        )
    )


# --- estimates for dashboards over very large tables ----------------------------


def approx_distinct_customers_by_year(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Order rows and an estimate of distinct customer ids per order year.

    HyperLogLog++ with relative standard deviation ``rsd``: fixed memory per
    year and a mergeable partial state, so no task ever holds all the ids of a
    year.
    """
    return orders.groupBy(calendar_year("orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("customerid", rsd).cast("double").alias("approx_customers"),
    )


def approx_subtotal_quantiles_by_year(
    lines: DataFrame, orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of shipped order subtotals.

    Greenwald-Khanna summaries with rank error of at most 1/``accuracy`` of
    the rows per year; each returned value occurs among the year's subtotals.
    """
    rows = sales_summary_by_quarter(lines, orders).where(F.col("subtotal").isNotNull())
    quantiles = F.percentile_approx(
        F.col("subtotal").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        rows.groupBy(calendar_year("shippeddate").alias("ship_year"))
        .agg(F.count(F.lit(1)).alias("order_rows"), quantiles.alias("q"))
        .select(
            "ship_year",
            "order_rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
