-- Order lines with a known product, its name and the exact discounted amount.
SELECT d.orderid, d.productid, p.productname, CAST(d.unitprice AS DECIMAL(12,2)) AS unitprice,
       d.quantity, CAST(d.discount AS DECIMAL(4,2)) AS discount,
       CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS extendedprice
FROM orderdetails d JOIN products p ON p.productid = d.productid
