-- Shipped orders with a known customer and a subtotal above 2500, by ship year.
WITH subtotals AS (
  SELECT orderid, CAST(sum(CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS subtotal
  FROM orderdetails d GROUP BY orderid)
SELECT year(o.shippeddate)::INTEGER AS ship_year, s.subtotal AS saleamount, o.orderid,
       c.companyname, CAST(o.shippeddate AS DATE) AS shippeddate
FROM customer_orders o
JOIN customers c ON c.customerid = o.customerid
JOIN subtotals s ON s.orderid = o.orderid
WHERE s.subtotal > 2500 AND o.shippeddate IS NOT NULL
