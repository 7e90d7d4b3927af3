-- Orders shipped in 1997 with a known customer and a subtotal above 2500.
WITH subtotals AS (
  SELECT orderid,
         CAST(sum(CAST(unitprice AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS subtotal
  FROM orderdetails GROUP BY orderid)
SELECT s.subtotal AS saleamount, o.orderid, c.companyname, CAST(o.shippeddate AS DATE) AS shippeddate
FROM customer_orders o
JOIN customers c ON c.customerid = o.customerid
JOIN subtotals s ON s.orderid = o.orderid
WHERE s.subtotal > 2500
  AND CAST(o.shippeddate AS DATE) BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
