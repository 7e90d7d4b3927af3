"""Serving tables: typed, keyed copies of the reports.

Each report is published twice: as a warehouse snapshot holding exactly the
report's rows, and into a serving table with declared column types and a
primary key, where rows are merged by key. This module declares the serving
tables, creates them (provisioning) and converts report rows to their types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerview.plans.reports import DEFAULT_YEAR
from ledgerview.schemas import AMOUNT, FRACTION, MONEY
from ledgerview.sinks.snapshots import SnapshotTable

# Serving type of every report column, by column name.
_BIGINT_COLUMNS = ("orderid", "productid", "supplierid", "categoryid", "employeeid", "shipvia")
_INT_COLUMNS = ("quantity", "unitsinstock", "unitsonorder", "reorderlevel")
_AMOUNT_COLUMNS = ("extendedprice", "subtotal", "saleamount", "productsales", "categorysales")
_DATE_COLUMNS = ("orderdate", "requireddate", "shippeddate")


def serving_type(column: str) -> T.DataType:
    if column in _BIGINT_COLUMNS:
        return T.LongType()
    if column in _INT_COLUMNS:
        return T.IntegerType()
    if column in ("unitprice", "freight"):
        return MONEY
    if column == "discount":
        return FRACTION
    if column in _AMOUNT_COLUMNS:
        return AMOUNT
    if column in _DATE_COLUMNS:
        return T.DateType()
    if column == "discontinued":
        return T.BooleanType()
    return T.StringType()


@dataclass(frozen=True)
class ServingSpec:
    """A report's publication: names, columns, key and duplicate-key tie-break."""

    report: str
    serving_table: str
    warehouse_table: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    tiebreak: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, serving_type(c), True) for c in self.columns]
        )


_ORDER_ADDRESS = (
    "orderid",
    "customerid",
    "employeeid",
    "orderdate",
    "requireddate",
    "shippeddate",
    "shipvia",
    "freight",
    "shipname",
    "shipaddress",
    "shipcity",
    "shipregion",
    "shippostalcode",
    "shipcountry",
    "companyname",
    "address",
    "city",
    "region",
    "postalcode",
    "country",
)
_INVOICE = (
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
)
_LINE_TIEBREAK = ("unitprice", "quantity", "discount")

# The published reports in dependency order: orders and order details come before
# invoices, order subtotals before the three reports built on them, product sales
# before category sales. Sales of one year carry it in their tables' names.
_SPECS: tuple[ServingSpec, ...] = (
    ServingSpec(
        "customers_suppliers_by_city",
        "customer_and_suppliers_by_city",
        "customer_and_suppliers_by_city",
        ("city", "companyname", "contactname", "relationship"),
        ("city", "companyname", "contactname", "relationship"),
    ),
    ServingSpec(
        "alphabetical_products",
        "alphabetical_list_of_products",
        "alphabetical_list_of_products",
        (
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
            "categoryname",
        ),
        ("productid", "categoryid", "supplierid"),
    ),
    ServingSpec(
        "current_products",
        "product_list",
        "current_product_list",
        ("productid", "productname"),
        ("productid",),
    ),
    ServingSpec(
        "orders_with_customers",
        "orders_qry",
        "orders_qry",
        _ORDER_ADDRESS,
        ("orderid", "customerid", "employeeid"),
    ),
    ServingSpec(
        "products_above_average_price",
        "products_above_average_price",
        "products_above_average_price",
        ("productname", "unitprice"),
        ("productname",),
    ),
    ServingSpec(
        "products_by_category",
        "products_by_category",
        "products_by_category",
        ("categoryname", "productname", "quantityperunit", "unitsinstock", "discontinued"),
        ("categoryname", "productname"),
    ),
    ServingSpec(
        "quarterly_orders",
        "quarterly_orders",
        "quarterly_orders",
        ("customerid", "companyname", "city", "country"),
        ("customerid",),
    ),
    ServingSpec(
        "order_details_extended",
        "order_details_extended",
        "order_details_extended",
        ("orderid", "productid", "productname", "unitprice", "quantity", "discount", "extendedprice"),
        ("orderid", "productid"),
        _LINE_TIEBREAK,
    ),
    ServingSpec(
        "invoices",
        "invoices",
        "invoices",
        _INVOICE,
        ("customerid", "orderid", "productid"),
        _LINE_TIEBREAK,
    ),
    ServingSpec(
        "order_subtotals",
        "order_subtotals",
        "order_subtotals",
        ("orderid", "subtotal"),
        ("orderid",),
    ),
    ServingSpec(
        "product_sales_for_year",
        "product_sales_for_{year}",
        "product_sales_for_{year}",
        ("categoryname", "productname", "productsales"),
        ("categoryname", "productname"),
    ),
    ServingSpec(
        "category_sales_for_year",
        "category_sales_for_{year}",
        "category_sales_for_{year}",
        ("categoryname", "categorysales"),
        ("categoryname",),
    ),
    ServingSpec(
        "sales_by_category",
        "sales_by_category",
        "sales_by_category",
        ("categoryid", "categoryname", "productname", "productsales"),
        # Keyed per product as well as per category: a key on the category
        # alone would keep one arbitrary product of each category.
        ("categoryid", "productname"),
    ),
    ServingSpec(
        "sales_totals_by_amount",
        "sales_totals_by_amount",
        "sales_totals_by_amount",
        ("saleamount", "orderid", "companyname", "shippeddate"),
        ("orderid",),
    ),
    ServingSpec(
        "sales_summary_by_quarter",
        "summary_of_sales_by_quarter",
        "summary_of_sales_by_quarter",
        ("shippeddate", "orderid", "subtotal"),
        ("orderid",),
    ),
    ServingSpec(
        "sales_summary_by_year",
        "summary_of_sales_by_year",
        "summary_of_sales_by_year",
        ("shippeddate", "orderid", "subtotal"),
        ("orderid",),
    ),
)


def serving_specs(year: int) -> tuple[ServingSpec, ...]:
    """The published reports of a run for ``year``, in dependency order."""
    return tuple(
        replace(
            spec,
            serving_table=spec.serving_table.format(year=year),
            warehouse_table=spec.warehouse_table.format(year=year),
        )
        for spec in _SPECS
    )


SERVING_SPECS = serving_specs(DEFAULT_YEAR)
SPECS_BY_REPORT = {spec.report: spec for spec in SERVING_SPECS}


def serving_table(spark: SparkSession, root: str, spec: ServingSpec) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/serving/{spec.serving_table}", spec.schema)


def warehouse_table(spark: SparkSession, root: str, spec: ServingSpec) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/warehouse/{spec.warehouse_table}")


def create_serving_tables(
    spark: SparkSession,
    root: str,
    reset: bool = False,
    tag: str = "provisioned",
    year: int = DEFAULT_YEAR,
) -> None:
    """Create every missing serving table of a run for ``year`` empty, with its types.

    With ``reset=True`` existing tables are emptied too (their history stays
    in older snapshots).
    """
    specs = serving_specs(year)
    missing = [
        table
        for table in (serving_table(spark, root, spec) for spec in specs)
        if reset or not table.exists()
    ]
    # Creating a table is one small Spark job; they run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda table: table.truncate(tag), missing))


def provision_serving_tables(
    spark: SparkSession,
    root: str,
    reset: bool = False,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Make sure that all serving tables of a run for ``year`` exist, and list what they hold.

    Missing tables are created empty. Existing ones keep their rows, unless ``reset``
    asks to empty them. Returns one row per table and column with its position and type, its
    position in the key (null outside the key), and the number of rows in the table.
    """
    create_serving_tables(spark, root, reset, year=year)
    specs = serving_specs(year)
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(lambda spec: serving_table(spark, root, spec).read().count(), specs))
    rows = [
        (
            spec.serving_table,
            field.name,
            position,
            field.dataType.simpleString(),
            spec.key.index(field.name) + 1 if field.name in spec.key else None,
            count,
        )
        for spec, count in zip(specs, counts)
        for position, field in enumerate(spec.schema.fields, 1)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, column_position int, data_type string,"
        " key_position int, table_rows bigint",
    )
