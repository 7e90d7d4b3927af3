"""Accounts, baskets, forecasts and regional shares on small tables. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from conftest import tables_dir
from ledgerview import jobs
from ledgerview.plans.accounts import customer_accounts
from ledgerview.plans.baskets import products_bought_together
from ledgerview.plans.planning import category_sales_forecast
from ledgerview.schemas import RAW_SCHEMAS
from ledgerview.sources.tables import read_table


def made(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def line(order, product, price=10.0, quantity=1, day=1):
    return {"orderid": order, "productid": product, "unitprice": price, "quantity": quantity, "discount": 0.0, "loadedat": dt.datetime(1998, 1, day)}


@pytest.mark.parametrize("block", [200, 3])
def test_pairs_equal_a_plain_count(spark, block):
    rng = random.Random(6)
    baskets = {o: {rng.randint(1, 30) for _ in range(rng.choice([1, 3, 25]))} for o in range(60)}
    lines = [line(o, p) for o, basket in baskets.items() for p in basket for _ in range(rng.randint(1, 2))]
    lines += [line(1, None), line(2, 99)]
    products = made(spark, "products", [{"productid": p, "productname": "twin"} for p in range(1, 31)])
    got = products_bought_together(made(spark, "orderdetails", lines), products, min_orders=3, block_products=block).collect()
    held = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    expected = {(a, b): (n, held[a], held[b], round(n * 60 / (held[a] * held[b]), 9)) for (a, b), n in pairs.items() if n >= 3}
    assert {(r.product_a, r.product_b): (*tuple(r)[4:7], round(r.lift, 9)) for r in got} == expected
    assert len(got) == len(expected)


def test_firms_registered_twice_are_one_account(spark):
    customers = made(spark, "customers", [
        {"customerid": "B", "companyname": "Acme ", "contactname": "Jo", "city": "Rome"},
        {"customerid": "A", "companyname": "ACME", "contactname": "jo", "city": " rome"},
        {"customerid": "C", "companyname": "Acme", "contactname": None, "city": "Rome"},
        {"customerid": "D", "companyname": "Acme", "contactname": None, "city": "Rome"},
    ])
    day = dt.datetime(1997, 1, 1)
    written = ["A", "B", "b ", "c", "Z", None]
    orders = [{"orderid": i, "customerid": c, "orderdate": day, "loadedat": day} for i, c in enumerate(written)]
    # Order 0 was first taken down for another customer.
    orders.append({"orderid": 0, "customerid": "D", "orderdate": day, "loadedat": dt.datetime(1996, 1, 1)})
    lines = [line(0, 1), line(0, 1, quantity=3, day=2), line(1, 2, 0.5), line(2, 1), line(4, 1)]
    got = {r.account_id: tuple(r)[1:] for r in customer_accounts(customers, made(spark, "customer_orders", orders), made(spark, "orderdetails", lines)).collect()}
    assert got == {
        "A": ("ACME", ["A", "B"], 3, Decimal("40.5")),
        "C": ("Acme", ["C"], 1, None),
        "D": ("Acme", ["D"], 0, None),
    }


def test_forecast_error_and_later_orders(spark):
    folder = tables_dir("sf0.01")
    lines, orders, products, categories = (
        read_table(spark, folder, n) for n in ("orderdetails", "customer_orders", "products", "categories")
    )
    rows = category_sales_forecast(lines, orders, products, categories).collect()
    assert len(rows) == 3 * categories.count() and all(r.forecast >= 0 for r in rows)
    # The mean of the twelve months before, from a forecast one year of months wide.
    past = Counter()
    for first in (dt.date(1997, 10, 1), dt.date(1998, 1, 1), dt.date(1998, 4, 1), dt.date(1998, 7, 1)):
        for r in category_sales_forecast(lines, orders, products, categories, first).collect():
            past[r.categoryid] += float(r.actual) / 12
    error = sum(abs(r.forecast - float(r.actual)) for r in rows)
    assert error <= 1.25 * sum(abs(past[r.categoryid] - float(r.actual)) for r in rows)
    early = orders.where("orderdate < timestamp_ntz'1998-10-01'")
    again = category_sales_forecast(lines, early, products, categories).collect()
    assert {(r.categoryid, r.month): r.forecast for r in again} == pytest.approx({(r.categoryid, r.month): r.forecast for r in rows})
    assert sum(r.actual for r in again) == 0 < sum(r.actual for r in rows)


def test_regions_add_up_to_the_company(spark):
    folder = tables_dir("sf0.01")
    regions, company = Counter(), Counter()
    for r in jobs.regional_sales_allocation(spark, folder).collect():
        regions[r.year] += r.sales or 0
    for r in jobs.sales_by_employee_year(spark, folder).collect():
        company[r.year] += float(r.sales or 0)
    assert regions == pytest.approx(company)
