-- Distinct customers ordering in 1997; unmatched orders give one all-null row.
SELECT DISTINCT c.customerid, c.companyname, c.city, c.country
FROM customer_orders o LEFT JOIN customers c ON c.customerid = o.customerid
WHERE CAST(o.orderdate AS DATE) BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'
