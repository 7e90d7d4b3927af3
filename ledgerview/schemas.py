"""Declared schemas of the raw extract tables.

Raw extracts arrive as one file per table. Every reader in the package uses
these declarations instead of type inference, so a table reads the same way
from Parquet or from comma-separated text, and a file with a wrong column type
fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(
        ("categoryid", _L), ("categoryname", _S), ("description", _S)
    ),
    "shippers": _struct(("shipperid", _L), ("companyname", _S), ("phone", _S)),
    "employees": _struct(
        ("employeeid", _L),
        ("lastname", _S),
        ("firstname", _S),
        ("title", _S),
        ("titleofcourtesy", _S),
        ("birthdate", _TS),
        ("hiredate", _TS),
        ("address", _S),
        ("city", _S),
        ("region", _S),
        ("postalcode", _S),
        ("country", _S),
        ("homephone", _S),
        ("extension", _S),
        ("notes", _S),
        ("reportsto", _L),
        ("photopath", _S),
    ),
    "territories": _struct(
        ("territoryid", _S), ("territorydescription", _S), ("regionid", _I)
    ),
    "employee_territories": _struct(("employeeid", _L), ("territoryid", _S)),
    "customers": _struct(
        ("customerid", _S),
        ("companyname", _S),
        ("contactname", _S),
        ("contacttitle", _S),
        ("address", _S),
        ("city", _S),
        ("region", _S),
        ("postalcode", _S),
        ("country", _S),
        ("phone", _S),
    ),
    "suppliers": _struct(
        ("supplierid", _L),
        ("companyname", _S),
        ("contactname", _S),
        ("address", _S),
        ("city", _S),
        ("country", _S),
        ("phone", _S),
        ("homepage", _S),
    ),
    "products": _struct(
        ("productid", _L),
        ("productname", _S),
        ("supplierid", _L),
        ("categoryid", _L),
        ("quantityperunit", _S),
        ("unitprice", _D),
        ("unitsinstock", _I),
        ("unitsonorder", _I),
        ("reorderlevel", _I),
        ("discontinued", _I),
    ),
    "customer_orders": _struct(
        ("orderid", _L),
        ("customerid", _S),
        ("employeeid", _L),
        ("orderdate", _TS),
        ("requireddate", _TS),
        ("shippeddate", _TS),
        ("shipvia", _L),
        ("freight", _D),
        ("shipname", _S),
        ("shipaddress", _S),
        ("shipcity", _S),
        ("shipregion", _S),
        ("shippostalcode", _S),
        ("shipcountry", _S),
        ("loadedat", _TS),
    ),
    "orderdetails": _struct(
        ("orderid", _L),
        ("productid", _L),
        ("unitprice", _D),
        ("quantity", _I),
        ("discount", _D),
        ("loadedat", _TS),
    ),
}

# Tables that are kept apart from the extracts, for the jobs that ask for them by name.
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "regions": _struct(("regionid", _L), ("regiondescription", _S)),
}

# Exact money types used by every report: list and line prices and freight
# carry two decimals, discounts are two-decimal fractions, and amounts keep
# the full four decimals of price x quantity x (1 - discount), unrounded.
MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(4, 2)
AMOUNT = T.DecimalType(38, 4)
