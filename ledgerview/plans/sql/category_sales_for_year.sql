-- Sales per category name of orders shipped in 1997.
SELECT c.categoryname,
       CAST(sum(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS categorysales
FROM orderdetails d
JOIN customer_orders o ON o.orderid = d.orderid
JOIN products p ON p.productid = d.productid
JOIN categories c ON c.categoryid = p.categoryid
WHERE CAST(o.shippeddate AS DATE) BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
GROUP BY c.categoryname
