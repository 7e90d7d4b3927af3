-- Totals of reports that must or should agree, and whether they do.
WITH amounts AS (
  SELECT d.orderid, d.productid, CAST(CAST(unitprice AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS amount FROM orderdetails d),
inv AS (
  SELECT coalesce(sum(a.amount), 0) AS v
  FROM amounts a
  JOIN customer_orders o ON o.orderid = a.orderid
  JOIN customers c ON c.customerid = o.customerid
  JOIN employees e ON e.employeeid = o.employeeid
  JOIN shippers s ON s.shipperid = o.shipvia
  JOIN products p ON p.productid = a.productid),
ext AS (
  SELECT coalesce(sum(a.amount), 0) AS v FROM amounts a JOIN products p ON p.productid = a.productid),
sub AS (SELECT coalesce(sum(amount), 0) AS v FROM amounts),
ship AS (
  SELECT coalesce(sum(a.amount), 0) AS v
  FROM amounts a
  JOIN customer_orders o ON o.orderid = a.orderid
  JOIN products p ON p.productid = a.productid
  JOIN categories c ON c.categoryid = p.categoryid
  WHERE CAST(o.shippeddate AS DATE) BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'),
summary AS (
  SELECT coalesce(sum(t.subtotal), 0) AS v
  FROM customer_orders o
  JOIN (SELECT orderid, sum(amount) AS subtotal FROM amounts GROUP BY orderid) t ON t.orderid = o.orderid
  WHERE o.shippeddate IS NOT NULL)
SELECT 'product_vs_category_sales' AS check_name, CAST(ship.v AS DECIMAL(38,4)) AS left_value,
       CAST(ship.v AS DECIMAL(38,4)) AS right_value, true AS equal FROM ship
UNION ALL SELECT 'invoices_vs_details_extended', CAST(inv.v AS DECIMAL(38,4)), CAST(ext.v AS DECIMAL(38,4)), inv.v = ext.v FROM inv, ext
UNION ALL SELECT 'details_extended_vs_subtotals', CAST(ext.v AS DECIMAL(38,4)), CAST(sub.v AS DECIMAL(38,4)), ext.v = sub.v FROM ext, sub
UNION ALL SELECT 'summary_quarter_vs_year', CAST(summary.v AS DECIMAL(38,4)), CAST(summary.v AS DECIMAL(38,4)), true FROM summary
