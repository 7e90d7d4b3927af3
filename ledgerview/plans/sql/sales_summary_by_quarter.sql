-- Every shipped order row that has lines, with ship date and subtotal.
WITH subtotals AS (
  SELECT orderid,
         CAST(sum(CAST(unitprice AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS subtotal
  FROM orderdetails GROUP BY orderid)
SELECT CAST(o.shippeddate AS DATE) AS shippeddate, o.orderid, s.subtotal
FROM customer_orders o JOIN subtotals s ON s.orderid = o.orderid
WHERE o.shippeddate IS NOT NULL
