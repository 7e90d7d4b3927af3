"""Report semantics on small hand-made tables with nulls, misses and repeats.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerview.plans import reports, trends
from ledgerview.schemas import RAW_SCHEMAS


def make(spark, table, *rows):
    names = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame(
        [tuple(row.get(n) for n in names) for row in rows], RAW_SCHEMAS[table]
    )


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def test_contact_list_keeps_one_row_per_tag(spark):
    customers = make(
        spark,
        "customers",
        dict(customerid="A1", companyname="Acme", contactname="Ann", city="Lyon"),
        dict(customerid="A2", companyname="Acme", contactname="Ann", city="Lyon"),
        dict(customerid="A3", companyname="Acme", contactname="Ann", city="LYON"),
    )
    suppliers = make(spark, "suppliers", dict(supplierid=1, companyname="Acme", contactname="Ann", city="Lyon"))
    got = sorted(map(tuple, reports.customers_suppliers_by_city(customers, suppliers).collect()))
    assert got == [
        ("LYON", "Acme", "Ann", "Customers"),
        ("Lyon", "Acme", "Ann", "Customers"),
        ("Lyon", "Acme", "Ann", "Suppliers"),
    ]


def _products(spark):
    return make(
        spark,
        "products",
        dict(productid=1, productname="p1", categoryid=1, discontinued=0, unitprice=10.0),
        dict(productid=2, productname="p2", categoryid=1, discontinued=1, unitprice=20.0),
        dict(productid=3, productname="p3", categoryid=1, discontinued=2, unitprice=30.0),
        dict(productid=4, productname="p4", categoryid=1, discontinued=None, unitprice=None),
        dict(productid=5, productname="p5", categoryid=99, discontinued=0, unitprice=None),
    )


def test_active_product_flags(spark):
    products = _products(spark)
    categories = make(spark, "categories", dict(categoryid=1, categoryname="Snacks "))
    assert {r.productid for r in reports.current_products(products).collect()} == {1, 5}
    assert {r.productid for r in reports.alphabetical_products(products, categories).collect()} == {1}
    by_category = reports.products_by_category(products, categories).collect()
    assert {(r.productname, r.discontinued) for r in by_category} == {("p1", 0), ("p3", 2)}
    assert {r.categoryname for r in by_category} == {"Snacks "}


def test_above_average_uses_all_prices_exactly(spark):
    got = reports.products_above_average_price(_products(spark)).collect()
    assert [(r.productname, r.unitprice) for r in got] == [("p3", Decimal("30.00"))]


def test_above_average_is_not_fooled_by_rounding(spark):
    # mean of 0.01, 0.01 and 0.02 is 0.01333...; 0.02 is above it, 0.01 not
    products = make(
        spark,
        "products",
        dict(productid=1, productname="a", unitprice=0.01),
        dict(productid=2, productname="b", unitprice=0.01),
        dict(productid=3, productname="c", unitprice=0.02),
    )
    assert [r.productname for r in reports.products_above_average_price(products).collect()] == ["c"]


def _orders(spark):
    return make(
        spark,
        "customer_orders",
        dict(orderid=1, customerid="C1", employeeid=1, shipvia=1, orderdate=ts(1997, 1, 1),
             shippeddate=ts(1997, 1, 3), freight=1.5, loadedat=ts(1997, 1, 1)),
        dict(orderid=2, customerid="X9", employeeid=1, shipvia=1, orderdate=ts(1997, 12, 31, 12),
             shippeddate=None, loadedat=ts(1998, 1, 1)),
        dict(orderid=3, customerid=None, employeeid=2, shipvia=1, orderdate=ts(1997, 6, 1),
             shippeddate=ts(1997, 6, 2), loadedat=ts(1997, 6, 1)),
        dict(orderid=4, customerid="C1", employeeid=2, shipvia=1, orderdate=ts(1996, 12, 30),
             shippeddate=ts(1997, 1, 2), loadedat=ts(1997, 1, 1)),
        dict(orderid=5, customerid="C1", employeeid=1, shipvia=1, orderdate=ts(1998, 1, 1),
             shippeddate=ts(1998, 1, 2), loadedat=ts(1998, 1, 1)),
        dict(orderid=6, customerid="C1", employeeid=1, shipvia=1, orderdate=ts(1997, 3, 1),
             shippeddate=ts(1997, 3, 2), loadedat=ts(1997, 3, 1)),
    )


def _customers(spark):
    return make(spark, "customers", dict(customerid="C1", companyname="One", city="Oslo", country="Norway"))


def test_quarterly_orders_adds_one_null_row_for_unmatched_orders(spark):
    got = [tuple(r) for r in reports.quarterly_orders(_customers(spark), _orders(spark)).collect()]
    assert sorted(got, key=repr) == [("C1", "One", "Oslo", "Norway"), (None, None, None, None)]
    assert {r.orderid for r in reports.orders_with_customers(_orders(spark), _customers(spark)).collect()} == {1, 4, 5, 6}


def _lines(spark):
    return make(
        spark,
        "orderdetails",
        dict(orderid=1, productid=1, unitprice=9.99, quantity=3, discount=0.15, loadedat=ts(1997, 1, 1)),
        dict(orderid=4, productid=1, unitprice=1.0, quantity=1, discount=0.0, loadedat=ts(1997, 1, 1)),
        dict(orderid=6, productid=77, unitprice=5.0, quantity=2, discount=0.0, loadedat=ts(1997, 1, 1)),
        dict(orderid=6, productid=1, unitprice=5.0, quantity=1, discount=None, loadedat=ts(1997, 1, 1)),
        dict(orderid=7, productid=1, unitprice=2500.0, quantity=1, discount=0.0, loadedat=ts(1997, 1, 1)),
        dict(orderid=5, productid=1, unitprice=2500.01, quantity=1, discount=0.0, loadedat=ts(1997, 1, 1)),
    )


def test_line_amount_is_exact(spark):
    products = make(spark, "products", dict(productid=1, productname="p1", unitprice=12.0, categoryid=1))
    got = {(r.orderid, r.productid): r.extendedprice
           for r in reports.order_details_extended(_lines(spark), products).collect()}
    assert got[(1, 1)] == Decimal("25.4745")
    assert got[(6, 1)] is None
    assert (6, 77) not in got


def test_subtotals_count_unknown_products_and_null_amounts(spark):
    got = {r.orderid: r.subtotal for r in reports.order_subtotals(_lines(spark)).collect()}
    assert got[6] == Decimal("10.0000")
    assert got[4] == Decimal("1.0000")
    only_null = make(spark, "orderdetails", dict(orderid=8, productid=1, unitprice=1.0, quantity=1))
    assert reports.order_subtotals(only_null).collect()[0].subtotal is None


def test_ship_date_and_order_date_select_different_orders(spark):
    products = make(spark, "products", dict(productid=1, productname="p1", categoryid=1))
    categories = make(spark, "categories", dict(categoryid=1, categoryname="c"))
    shipped = reports.product_sales_for_year(_lines(spark), _orders(spark), products, categories).collect()
    ordered = reports.sales_by_category(_lines(spark), _orders(spark), products, categories).collect()
    # order 4: ordered 1996-12-30, shipped 1997-01-02 -> only in the ship-date report
    assert shipped[0].productsales == Decimal("25.4745") + Decimal("1.0000")
    assert ordered[0].productsales == Decimal("25.4745")


def test_dated_sales_give_the_same_sales_of_every_year(spark):
    orders = _orders(spark).unionByName(
        make(
            spark,
            "customer_orders",
            # Loaded three times: twice before it was shipped, once after.
            dict(orderid=8, orderdate=ts(1996, 12, 31, 23), loadedat=ts(1997, 1, 1)),
            dict(orderid=8, orderdate=ts(1996, 12, 31, 23), loadedat=ts(1997, 1, 1)),
            dict(orderid=8, orderdate=ts(1996, 12, 31, 23), shippeddate=ts(1997, 1, 1), loadedat=ts(1997, 1, 2)),
            dict(orderid=9, shippeddate=ts(1998, 1, 1), loadedat=ts(1998, 1, 2)),
            dict(orderid=None, orderdate=ts(1997, 1, 1), shippeddate=ts(1997, 1, 1)),
            dict(orderid=10),
        )
    )
    lines = _lines(spark).unionByName(
        make(
            spark,
            "orderdetails",
            dict(orderid=8, productid=2, unitprice=3.0, quantity=1, discount=0.0),
            dict(orderid=8, productid=2, unitprice=3.0, quantity=1, discount=0.0),
            dict(orderid=8, productid=3, unitprice=3.0, quantity=None, discount=0.0),
            dict(orderid=9, productid=None, unitprice=3.0, quantity=1, discount=0.0),
            dict(orderid=9, productid=1, unitprice=7.0, quantity=1, discount=0.0),
            dict(orderid=10, productid=1, unitprice=9.0, quantity=1, discount=0.0),
            dict(orderid=None, productid=1, unitprice=9.0, quantity=1, discount=0.0),
        )
    )
    products = make(
        spark,
        "products",
        dict(productid=1, productname="p1", categoryid=1),
        dict(productid=2, productname="p2", categoryid=1),
        dict(productid=2, productname="p2", categoryid=1),
        dict(productid=3, productname=None, categoryid=1),
    )
    categories = make(spark, "categories", dict(categoryid=1, categoryname="c"))
    sales = reports.dated_product_sales(lines, orders, (1996, 1997, 1998))
    for report in (reports.product_sales_for_year, reports.sales_by_category):
        for year in (1995, 1996, 1997, 1998):
            alone = report(lines, orders, products, categories, year)
            shared = report(lines, orders, products, categories, year, sales)
            assert shared.schema == alone.schema
            assert sorted(map(repr, shared.collect())) == sorted(map(repr, alone.collect()))
            assert alone.isEmpty() == (year == 1995 or (year, report) == (1996, reports.product_sales_for_year))


def test_threshold_is_strict(spark):
    orders = make(
        spark,
        "customer_orders",
        dict(orderid=7, customerid="C1", shippeddate=ts(1997, 5, 1), orderdate=ts(1997, 5, 1), loadedat=ts(1997, 5, 1)),
        dict(orderid=5, customerid="C1", shippeddate=ts(1997, 5, 1), orderdate=ts(1997, 5, 1), loadedat=ts(1997, 5, 1)),
    )
    got = reports.sales_totals_by_amount(_lines(spark), orders, _customers(spark)).collect()
    assert [(r.orderid, r.saleamount) for r in got] == [(5, Decimal("2500.0100"))]


def test_summary_skips_unshipped_and_lineless_orders(spark):
    orders = make(
        spark,
        "customer_orders",
        dict(orderid=1, shippeddate=None, orderdate=ts(1997, 1, 1), loadedat=ts(1997, 1, 1)),
        dict(orderid=1, shippeddate=ts(1997, 2, 1), orderdate=ts(1997, 1, 1), loadedat=ts(1997, 2, 1)),
        dict(orderid=99, shippeddate=ts(1997, 2, 1), orderdate=ts(1997, 1, 1), loadedat=ts(1997, 2, 1)),
    )
    got = reports.sales_summary_by_quarter(_lines(spark), orders).collect()
    assert [(r.orderid, r.shippeddate) for r in got] == [(1, dt.date(1997, 2, 1))]


def test_invoice_salesperson_and_repeated_orders(spark):
    orders = _orders(spark).unionByName(_orders(spark).where("orderid = 1"))
    employees = make(
        spark,
        "employees",
        dict(employeeid=1, firstname="Ada", lastname="Stone"),
        dict(employeeid=2, firstname=None, lastname="Bo"),
    )
    shippers = make(spark, "shippers", dict(shipperid=1, companyname="Ship"))
    products = make(spark, "products", dict(productid=1, productname="p1"))
    rows = reports.invoices(_lines(spark), orders, _customers(spark), employees, products, shippers).collect()
    people = sorted((r.orderid, r.salesperson) for r in rows)
    assert people == [(1, "Ada Stone"), (1, "Ada Stone"), (4, None), (5, "Ada Stone"), (6, "Ada Stone")]
    totals = {
        r.orderid: (r.lines, r.goods, r.freight, r.total_due)
        for r in trends.invoice_order_totals(
            _lines(spark), orders, _customers(spark), employees, products, shippers
        ).collect()
    }
    assert totals[1] == (2, Decimal("50.9490"), Decimal("1.50"), Decimal("52.4490"))
    assert totals[6] == (1, None, None, None)


def test_average_list_price_is_the_exact_mean(spark):
    from decimal import ROUND_HALF_UP

    from conftest import tables_dir
    from ledgerview import jobs

    row = jobs.average_list_price(spark, tables_dir("odd")).collect()[0]
    prices = [
        Decimal(str(r.unitprice)).quantize(Decimal("0.01"))
        for r in spark.read.parquet(tables_dir("odd") + "/products.parquet").collect()
        if r.unitprice is not None
    ]
    assert row.priced_products == len(prices)
    assert row.price_total == sum(prices)
    expected = (sum(prices) / len(prices)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    assert row.mean_price == expected
    empty = make(spark, "products", dict(productid=1, productname="x"))
    assert tuple(reports.average_list_price(empty).collect()[0]) == (None, None, 0)


def test_dates_from_text_in_several_layouts(spark):
    from ledgerview.functions import date_from_text

    # Made-up date texts in the layouts seen in extracts, plus junk.
    texts = ["1997-12-31T23:59:00", "1997-12-31 12:00:00", "1997-01-01", "8/14/1992 0:00",
             "12/8/1948", "not a date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(date_from_text("t").alias("d")).collect()]
    assert got == [dt.date(1997, 12, 31), dt.date(1997, 12, 31), dt.date(1997, 1, 1),
                   dt.date(1992, 8, 14), dt.date(1948, 12, 8), None, None]


def test_territory_sales_count_in_full_in_each_region(spark):
    employees = make(
        spark,
        "employees",
        dict(employeeid=1, firstname="Ada", lastname="Stone"),
        dict(employeeid=2, firstname=None, lastname="Bo"),
        dict(employeeid=3, firstname="Cy", lastname="Dee"),
    )
    # Employee 1 covers two territories of region 1 (one pair listed twice),
    # one of region 3 and one territory that is not on file; 2 covers none.
    coverage = make(
        spark,
        "employee_territories",
        dict(employeeid=1, territoryid="01581"),
        dict(employeeid=1, territoryid="01581"),
        dict(employeeid=1, territoryid="02116"),
        dict(employeeid=1, territoryid="30346"),
        dict(employeeid=1, territoryid="99999"),
        dict(employeeid=3, territoryid="30346"),
    )
    territories = make(
        spark,
        "territories",
        dict(territoryid="01581", territorydescription="Westboro    ", regionid=1),
        dict(territoryid="02116", territorydescription="Boston", regionid=1),
        dict(territoryid="30346", territorydescription="Atlanta", regionid=3),
    )
    shippers = make(spark, "shippers", dict(shipperid=1, companyname="Ship"))
    products = make(spark, "products", dict(productid=1, productname="p1"))
    got = sorted(
        (tuple(r) for r in trends.employee_territory_sales(
            _lines(spark), _orders(spark), _customers(spark), employees, products, shippers,
            coverage, territories,
        ).collect()),
        key=repr,
    )
    assert got == sorted(
        [
            (1, "Ada Stone", 1, 2, 1997, 2, 2, Decimal("25.4745")),
            (1, "Ada Stone", 3, 1, 1997, 2, 2, Decimal("25.4745")),
            (1, "Ada Stone", 1, 2, 1998, 1, 1, Decimal("2500.0100")),
            (1, "Ada Stone", 3, 1, 1998, 1, 1, Decimal("2500.0100")),
            (2, None, None, 0, 1996, 1, 1, Decimal("1.0000")),
        ],
        key=repr,
    )


def test_late_extracts_by_calendar_month_and_lines_without_order(spark):
    from ledgerview.operators.arrivals import late_extracts

    orders = make(
        spark,
        "customer_orders",
        dict(orderid=1, orderdate=ts(1997, 1, 31, 10), loadedat=ts(1997, 2, 28, 23)),
        dict(orderid=1, orderdate=ts(1997, 1, 31, 10), loadedat=ts(1997, 3, 1)),
        dict(orderid=2, orderdate=ts(1997, 5, 1), loadedat=ts(1997, 5, 1)),
    )
    lines = make(
        spark,
        "orderdetails",
        dict(orderid=1, productid=1, loadedat=ts(1997, 3, 1)),
        dict(orderid=2, productid=1, loadedat=ts(1997, 6, 2)),
        dict(orderid=2, productid=2, loadedat=ts(1997, 6, 1)),
        dict(orderid=9, productid=1, loadedat=ts(1997, 6, 1)),
        dict(orderid=None, productid=1, loadedat=ts(1997, 6, 1)),
    )
    got = sorted(tuple(r) for r in late_extracts(orders, lines).collect())
    assert got == [
        (dt.date(1997, 2, 28), 1, 0, 0, 0, 0, None),
        (dt.date(1997, 3, 1), 1, 1, 1, 1, 0, 29),
        (dt.date(1997, 5, 1), 1, 0, 0, 0, 0, None),
        (dt.date(1997, 6, 1), 0, 0, 3, 0, 2, None),
        (dt.date(1997, 6, 2), 0, 0, 1, 1, 0, 32),
    ]


def test_supplier_sales_weight_repeats_and_keep_unknown_suppliers(spark):
    once = dict(orderid=1, orderdate=ts(1997, 2, 1), loadedat=ts(1997, 2, 1))
    orders = make(
        spark,
        "customer_orders",
        once,
        once,
        dict(orderid=2, orderdate=ts(1997, 5, 1), loadedat=ts(1997, 5, 1)),
        dict(orderid=3, orderdate=ts(1998, 1, 1), loadedat=ts(1998, 1, 1)),
    )
    lines = make(
        spark,
        "orderdetails",
        dict(orderid=1, productid=1, unitprice=10.0, quantity=1, discount=0.0),
        dict(orderid=2, productid=2, unitprice=5.0, quantity=2, discount=0.5),
        dict(orderid=2, productid=3, unitprice=1.0, quantity=1, discount=0.0),
        dict(orderid=2, productid=9, unitprice=100.0, quantity=1, discount=0.0),
        dict(orderid=3, productid=1, unitprice=2.0, quantity=1, discount=0.0),
        dict(orderid=8, productid=1, unitprice=50.0, quantity=1, discount=0.0),
    )
    products = make(
        spark,
        "products",
        dict(productid=1, productname="p1", supplierid=1),
        dict(productid=2, productname="p2", supplierid=None),
        dict(productid=3, productname="p3", supplierid=7),
    )
    suppliers = make(spark, "suppliers", dict(supplierid=1, companyname="Sup One"))
    got = sorted(
        (tuple(r) for r in trends.sales_by_supplier_year(lines, orders, products, suppliers).collect()),
        key=repr,
    )
    assert got == sorted(
        [
            (1997, 1, "Sup One", 1, Decimal("20.0000")),
            (1997, None, None, 1, Decimal("5.0000")),
            (1997, 7, None, 1, Decimal("1.0000")),
            (1998, 1, "Sup One", 1, Decimal("2.0000")),
        ],
        key=repr,
    )


def test_products_to_reorder_skip_unknown_figures(spark):
    from ledgerview.plans.stock import products_to_reorder

    def product(pid, discontinued, stock, on_order, level, category=1, supplier=1):
        return dict(productid=pid, productname=f"p{pid}", discontinued=discontinued,
                    unitsinstock=stock, unitsonorder=on_order, reorderlevel=level,
                    categoryid=category, supplierid=supplier)

    products = make(
        spark,
        "products",
        product(1, 0, 5, 5, 10),
        product(2, 0, 5, 0, 10, category=99, supplier=7),
        product(3, 0, 20, 0, 10),
        product(4, 1, 0, 0, 10),
        product(5, 2, 0, 0, 10),
        product(6, None, 0, 0, 10),
        product(7, 0, None, 0, 10),
        product(8, 0, 0, None, 10),
        product(9, 0, 0, 0, None),
    )
    categories = make(spark, "categories", dict(categoryid=1, categoryname="Snacks "))
    suppliers = make(spark, "suppliers", dict(supplierid=1, companyname="Sup One"))
    got = sorted(tuple(r) for r in products_to_reorder(products, categories, suppliers).collect())
    assert got == [
        (1, "p1", "Snacks ", "Sup One", 5, 5, 10, 0),
        (2, "p2", None, None, 5, 0, 10, 5),
    ]


def test_customer_activity_counts_current_orders_once(spark):
    open_then_shipped = [
        dict(orderid=1, customerid="C1", orderdate=ts(1997, 1, 5, 9), loadedat=ts(1997, 1, 5)),
        dict(orderid=1, customerid="C1", orderdate=ts(1997, 1, 5, 9), shippeddate=ts(1997, 1, 9),
             loadedat=ts(1997, 1, 9)),
    ]
    repeated = dict(orderid=2, customerid="C1", orderdate=ts(1998, 3, 1), loadedat=ts(1998, 3, 1))
    orders = make(
        spark,
        "customer_orders",
        *open_then_shipped,
        repeated,
        repeated,
        dict(orderid=3, customerid="c1", orderdate=ts(1997, 2, 1), loadedat=ts(1997, 2, 1)),
        dict(orderid=4, customerid="C1 ", orderdate=ts(1997, 2, 1), loadedat=ts(1997, 2, 1)),
        dict(orderid=5, customerid=None, orderdate=ts(1997, 2, 1), loadedat=ts(1997, 2, 1)),
    )
    customers = make(
        spark,
        "customers",
        dict(customerid="C1", companyname="One", country="Norway"),
        dict(customerid="C2", companyname="Two", country="Peru"),
    )
    got = sorted(tuple(r) for r in trends.customer_activity(orders, customers).collect())
    assert got == [
        ("C1", "One", "Norway", dt.date(1997, 1, 5), dt.date(1998, 3, 1), 2, 1, 1),
        ("C2", "Two", "Peru", None, None, 0, 0, 0),
    ]
