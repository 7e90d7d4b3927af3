-- Per customer on file: first and last order day and counts of its current orders.
WITH cur AS (
  SELECT customerid, CAST(orderdate AS DATE) AS orderday, shippeddate
  FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY loadedat DESC) AS rn
        FROM customer_orders)
  WHERE rn = 1),
per_customer AS (
  SELECT customerid, min(orderday) AS first_order_day, max(orderday) AS last_order_day,
         count(*) AS orders, count(shippeddate) AS shipped_orders
  FROM cur GROUP BY customerid)
SELECT c.customerid, c.companyname, c.country, p.first_order_day, p.last_order_day,
       coalesce(p.orders, 0)::BIGINT AS orders, coalesce(p.shipped_orders, 0)::BIGINT AS shipped_orders,
       (coalesce(p.orders, 0) - coalesce(p.shipped_orders, 0))::BIGINT AS open_orders
FROM customers c LEFT JOIN per_customer p ON p.customerid = c.customerid
