-- Shipped order rows and subtotals per ship year and quarter.
WITH subtotals AS (
  SELECT orderid, CAST(sum(CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS subtotal
  FROM orderdetails d GROUP BY orderid),
summary AS (
  SELECT CAST(o.shippeddate AS DATE) AS shippeddate, o.orderid, s.subtotal
  FROM customer_orders o JOIN subtotals s ON s.orderid = o.orderid
  WHERE o.shippeddate IS NOT NULL)
SELECT year(shippeddate)::INTEGER AS ship_year, quarter(shippeddate)::INTEGER AS ship_quarter,
       count(*)::BIGINT AS order_rows, CAST(sum(subtotal) AS DECIMAL(38,4)) AS sales
FROM summary GROUP BY ALL
