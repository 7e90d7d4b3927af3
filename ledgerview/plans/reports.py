"""The sixteen sales reports.

Each report is a pure function from raw extract DataFrames (as declared in
``ledgerview.schemas``) to a DataFrame; it does no I/O and needs no session
views. Amounts are exact decimals: line price as decimal(12,2), discount as
decimal(4,2), amounts and sums as decimal(38,4). Date selections compare the
raw timestamps with literal bounds so they reach the Parquet scan.

Plans are shaped for very large order tables:

- Dimension tables join through ``join_lookup``, which broadcasts them only
  after proving they are small, and otherwise shuffles with adaptive skew
  splitting (one product sits on a tenth of all lines, one customer on a
  twentieth of all orders).
- Sales reports aggregate order lines per product before joining products
  and categories, so the hot product is reduced map-side instead of being
  shuffled line by line, and repeated order rows are folded into a count per
  order that weights each line amount exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.functions import (
    calendar_date,
    calendar_year,
    fraction,
    full_name,
    in_year,
    line_amount,
    money,
    sum_amount,
)
from ledgerview.operators.conform import ORDER_COLUMNS, conform_orders
from ledgerview.operators.joins import NAME_BROADCAST_ROWS, join_lookup
from ledgerview.schemas import AMOUNT

DEFAULT_YEAR = 1997
DEFAULT_THRESHOLD = Decimal(2500)

PRODUCT_COLUMNS = [
    "productid",
    "productname",
    "supplierid",
    "categoryid",
    "quantityperunit",
    "unitprice",
    "unitsinstock",
    "unitsonorder",
    "reorderlevel",
    "discontinued",
]
CUSTOMER_ADDRESS = ["companyname", "address", "city", "region", "postalcode", "country"]


# --- building blocks shared by several reports --------------------------------


def order_copies(orders: DataFrame, selected, *group_by) -> DataFrame:
    """Count the selected order rows per order id (and optional grouping).

    Repeated order rows multiply the lines they join to; folding them into a
    count per order keeps that weight exact while shrinking the order side of
    the join to one row per order.
    """
    return (
        orders.where(selected)
        .groupBy("orderid", *group_by)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def product_sales_of_orders(lines: DataFrame, copies: DataFrame, *group_by) -> DataFrame:
    """Exact sales per product (and grouping) over the lines of weighted orders.

    Lines are summed per product before any product lookup, with partial
    aggregation on the map side, so no task ever holds a hot product's lines.
    """
    weighted = lines.select(
        "orderid", "productid", line_amount().alias("amount")
    ).join(copies, "orderid")
    return weighted.groupBy("productid", *group_by).agg(
        sum_amount(F.col("amount") * F.col("copies")).alias("sales")
    )


def dated_product_sales(lines: DataFrame, orders: DataFrame, years: Iterable[int]) -> DataFrame:
    """Exact sales per product, ship year and order year of the orders shipped or placed in ``years``.

    A few rows per product. Stored once, they give the product sales of all these years, by
    ship date and by order date, without joining the lines to their orders for each report.
    """
    dates = [in_year(date, year) for year in years for date in ("shippeddate", "orderdate")]
    copies = order_copies(
        orders,
        reduce(Column.__or__, dates, F.lit(False)),
        calendar_year("shippeddate").alias("shipyear"),
        calendar_year("orderdate").alias("orderyear"),
    )
    return product_sales_of_orders(lines, copies, "shipyear", "orderyear")


def order_subtotals(lines: DataFrame) -> DataFrame:
    """Sum of discounted line amounts per order id, without freight.

    Every order id present in the lines gets a row, whether or not the order
    or its products exist; lines with a null price, quantity or discount add
    nothing, and an order with only such lines has a null subtotal.
    """
    return lines.groupBy("orderid").agg(sum_amount(line_amount()).alias("subtotal"))


# --- the reports --------------------------------------------------------------


def customers_suppliers_by_city(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Contact list of customer and supplier firms, tagged, without duplicates."""
    tagged = [
        df.select("city", "companyname", "contactname", F.lit(tag).alias("relationship"))
        for df, tag in ((customers, "Customers"), (suppliers, "Suppliers"))
    ]
    return tagged[0].unionByName(tagged[1]).distinct()


def alphabetical_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Full records of active products (discontinued = 0) with category name."""
    active = products.where(F.col("discontinued") == 0).select(
        *[money(c).alias(c) if c == "unitprice" else c for c in PRODUCT_COLUMNS]
    )
    names = categories.select("categoryid", "categoryname")
    return join_lookup(active, names, "categoryid").select(*PRODUCT_COLUMNS, "categoryname")


def current_products(products: DataFrame) -> DataFrame:
    """Id and name of every active product (discontinued = 0)."""
    return products.where(F.col("discontinued") == 0).select("productid", "productname")


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order row with its customer's company name and address."""
    staged = conform_orders(orders).select(*ORDER_COLUMNS)
    address = customers.select("customerid", *CUSTOMER_ADDRESS)
    return join_lookup(staged, address, "customerid").select(
        *ORDER_COLUMNS, *CUSTOMER_ADDRESS
    )


def products_above_average_price(products: DataFrame) -> DataFrame:
    """Products priced strictly above the mean list price of all products.

    The mean is never rounded: ``price > sum / n`` is evaluated as
    ``price * n > sum`` over exact decimals, with both figures computed as
    uncorrelated scalar subqueries inside the same plan.
    """
    price = money("unitprice")
    total = products.select(F.sum(price)).scalar()
    count = products.select(F.count(price)).scalar()
    return products.where(price * count > total).select(
        "productname", price.alias("unitprice")
    )


def average_list_price(products: DataFrame) -> DataFrame:
    """One row: the mean list price of all products with a price, and its parts.

    ``mean_price`` is Spark's exact decimal mean rounded half-up to six
    decimals (null when no product has a price); ``price_total`` and
    ``priced_products`` are the exact sum and count it comes from.
    """
    price = money("unitprice")
    return products.agg(
        F.avg(price).alias("mean_price"),
        F.sum(price).alias("price_total"),
        F.count(price).alias("priced_products"),
    )


def products_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Stock list of products not flagged discontinued = 1, with category name."""
    kept = products.where(F.col("discontinued") != 1).select(
        "categoryid", "productname", "quantityperunit", "unitsinstock", "discontinued"
    )
    names = categories.select("categoryid", "categoryname")
    return join_lookup(kept, names, "categoryid").select(
        "categoryname", "productname", "quantityperunit", "unitsinstock", "discontinued"
    )


def quarterly_orders(
    customers: DataFrame, orders: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Distinct customers with an order dated in ``year``.

    Orders whose customer id is null or unknown contribute one all-null row,
    as the outer join keeps them with an empty customer side. Customer ids are
    made distinct before the join, so a customer's many orders cost one row.
    """
    ordering = (
        orders.where(in_year("orderdate", year))
        .select(F.col("customerid").alias("ordered_by"))
        .distinct()
    )
    details = customers.select("customerid", "companyname", "city", "country")
    matched = ordering.join(
        details, ordering["ordered_by"] == details["customerid"], "left"
    )
    return matched.select("customerid", "companyname", "city", "country").distinct()


INVOICE_COLUMNS = [
    "shipname",
    "shipaddress",
    "shipcity",
    "shipregion",
    "shippostalcode",
    "shipcountry",
    "customerid",
    "customername",
    "address",
    "city",
    "region",
    "postalcode",
    "country",
    "salesperson",
    "orderid",
    "orderdate",
    "requireddate",
    "shippeddate",
    "shippername",
    "productid",
    "productname",
    "unitprice",
    "quantity",
    "discount",
    "extendedprice",
    "freight",
]


def invoices(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    shippers: DataFrame,
) -> DataFrame:
    """One invoice line per order line, with the order's freight on each line."""
    return invoices_of(
        orders_with_customers(orders, customers), order_details_extended(lines, products), employees, shippers
    )


def invoices_of(
    customer_orders: DataFrame, detail_lines: DataFrame, employees: DataFrame, shippers: DataFrame
) -> DataFrame:
    """``invoices`` from already computed orders with customers and extended order details.

    Salesperson and shipper are looked up once per order row. A miss in any lookup drops
    the line; repeated order or line rows multiply. Customers and products were looked up
    before, so the wide invoice rows are never shuffled.
    """
    salesperson = employees.select(
        "employeeid", full_name("firstname", "lastname").alias("salesperson")
    )
    shipper = shippers.select(
        F.col("shipperid").alias("shipvia"), F.col("companyname").alias("shippername")
    )
    order_side = customer_orders.withColumnRenamed("companyname", "customername")
    order_side = join_lookup(order_side, salesperson, "employeeid")
    order_side = join_lookup(order_side, shipper, "shipvia")
    return order_side.join(detail_lines, "orderid").select(*INVOICE_COLUMNS)


def order_details_extended(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with a known product, its name and discounted amount."""
    line_side = lines.select(
        "orderid",
        "productid",
        money("unitprice").alias("unitprice"),
        "quantity",
        fraction("discount").alias("discount"),
        line_amount().alias("extendedprice"),
    )
    product = products.select("productid", "productname")
    return join_lookup(line_side, product, "productid", max_rows=NAME_BROADCAST_ROWS).select(
        "orderid",
        "productid",
        "productname",
        "unitprice",
        "quantity",
        "discount",
        "extendedprice",
    )


def _named_product_sales(
    per_product: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    keys: list[str],
    out: str,
    group_by: tuple[str, ...] = (),
) -> DataFrame:
    product = products.select("productid", "productname", "categoryid")
    names = categories.select("categoryid", "categoryname")
    named = join_lookup(join_lookup(per_product, product, "productid"), names, "categoryid")
    return named.groupBy(*group_by, *keys).agg(
        F.sum("sales").cast(AMOUNT).alias(out)
    )


def product_sales_for_year(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    year: int = DEFAULT_YEAR,
    dated_sales: DataFrame | None = None,
) -> DataFrame:
    """Sales per category name and product name of orders shipped in ``year``.

    Taken from ``dated_sales`` of these lines and orders, if they are given.
    """
    if dated_sales is None:
        copies = order_copies(orders, in_year("shippeddate", year))
        per_product = product_sales_of_orders(lines, copies)
    else:
        per_product = dated_sales.where(F.col("shipyear") == year)
    return _named_product_sales(
        per_product, products, categories, ["categoryname", "productname"], "productsales"
    )


def category_sales_for_year(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Sales per category name of orders shipped in ``year``.

    Category ids sharing a name form one row; the total equals the total of
    ``product_sales_for_year``.
    """
    return category_sales_of(product_sales_for_year(lines, orders, products, categories, year))


def category_sales_of(product_sales: DataFrame) -> DataFrame:
    """Per-product sales summed per category name."""
    return product_sales.groupBy("categoryname").agg(
        F.sum("productsales").cast(AMOUNT).alias("categorysales")
    )


def sales_by_category(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    year: int = DEFAULT_YEAR,
    dated_sales: DataFrame | None = None,
) -> DataFrame:
    """Sales per category id, category name and product name, by order date.

    Taken from ``dated_sales`` of these lines and orders, if they are given.
    """
    if dated_sales is None:
        copies = order_copies(orders, in_year("orderdate", year))
        per_product = product_sales_of_orders(lines, copies)
    else:
        per_product = dated_sales.where(F.col("orderyear") == year)
    return _named_product_sales(
        per_product,
        products,
        categories,
        ["categoryid", "categoryname", "productname"],
        "productsales",
    )


def sales_totals_by_amount(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    year: int = DEFAULT_YEAR,
    threshold: Decimal | int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Orders shipped in ``year`` whose subtotal is strictly above ``threshold``."""
    return sales_totals_of(order_subtotals(lines), orders, customers, year, threshold)


def sales_totals_of(
    subtotals: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    year: int = DEFAULT_YEAR,
    threshold: Decimal | int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """``sales_totals_by_amount`` from already computed order subtotals."""
    large = subtotals.where(F.col("subtotal") > F.lit(Decimal(threshold)))
    shipped = orders.where(in_year("shippeddate", year)).select(
        "orderid", "customerid", calendar_date("shippeddate").alias("shippeddate")
    )
    named = join_lookup(shipped, customers.select("customerid", "companyname"), "customerid")
    return named.join(large, "orderid").select(
        F.col("subtotal").alias("saleamount"), "orderid", "companyname", "shippeddate"
    )


def sales_summary_by_quarter(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every shipped order row with its ship date and subtotal, all years.

    Despite the name, nothing is bucketed by quarter; orders without lines
    are absent and repeated order rows repeat.
    """
    return sales_summary_of(order_subtotals(lines), orders)


def sales_summary_of(subtotals: DataFrame, orders: DataFrame) -> DataFrame:
    """The per-order summary from already computed order subtotals."""
    shipped = orders.where(F.col("shippeddate").isNotNull()).select(
        calendar_date("shippeddate").alias("shippeddate"), "orderid"
    )
    return shipped.join(subtotals, "orderid").select("shippeddate", "orderid", "subtotal")


def sales_summary_by_year(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The same per-order list as ``sales_summary_by_quarter``, under its own name."""
    return sales_summary_by_quarter(lines, orders)
