-- Exact sum of discounted line amounts per order id.
SELECT orderid,
       CAST(sum(CAST(unitprice AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS subtotal
FROM orderdetails GROUP BY orderid
