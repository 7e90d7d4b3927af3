-- Invoice header per order from the invoice lines.
WITH inv AS (
  SELECT o.orderid, o.customerid, c.companyname AS customername, o.employeeid,
         e.firstname || ' ' || e.lastname AS salesperson, year(o.orderdate)::INTEGER AS year,
         CAST(o.freight AS DECIMAL(12,2)) AS freight, CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS extendedprice
  FROM orderdetails d
  JOIN customer_orders o ON o.orderid = d.orderid
  JOIN customers c ON c.customerid = o.customerid
  JOIN employees e ON e.employeeid = o.employeeid
  JOIN shippers s ON s.shipperid = o.shipvia
  JOIN products p ON p.productid = d.productid)
SELECT orderid, min(customerid) AS customerid, count(*)::BIGINT AS lines,
       CAST(sum(extendedprice) AS DECIMAL(38,4)) AS goods, max(freight) AS freight,
       CAST(sum(extendedprice) + max(freight) AS DECIMAL(38,4)) AS total_due
FROM inv GROUP BY orderid
