-- Sales per ship year and category name.
SELECT year(o.shippeddate)::INTEGER AS year, c.categoryname,
       CAST(sum(CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS categorysales
FROM orderdetails d
JOIN customer_orders o ON o.orderid = d.orderid
JOIN products p ON p.productid = d.productid
JOIN categories c ON c.categoryid = p.categoryid
WHERE o.shippeddate IS NOT NULL
GROUP BY ALL
