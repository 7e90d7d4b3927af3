-- Sales per order year, category id, category name and product name.
SELECT year(o.orderdate)::INTEGER AS year, c.categoryid, c.categoryname, p.productname,
       CAST(sum(CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS productsales
FROM orderdetails d
JOIN customer_orders o ON o.orderid = d.orderid
JOIN products p ON p.productid = d.productid
JOIN categories c ON c.categoryid = p.categoryid
GROUP BY ALL
