-- Invoiced sales, customers and orders per customer country and order year.
WITH inv AS (
  SELECT o.orderid, o.customerid, c.country, year(o.orderdate)::INTEGER AS year,
         CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS extendedprice
  FROM orderdetails d
  JOIN customer_orders o ON o.orderid = d.orderid
  JOIN customers c ON c.customerid = o.customerid
  JOIN employees e ON e.employeeid = o.employeeid
  JOIN shippers s ON s.shipperid = o.shipvia
  JOIN products p ON p.productid = d.productid)
SELECT country, year, count(DISTINCT customerid)::BIGINT AS customers,
       count(DISTINCT orderid)::BIGINT AS orders,
       CAST(sum(extendedprice) AS DECIMAL(38,4)) AS sales
FROM inv GROUP BY country, year
