-- Invoiced sales per salesperson, territory region and order year. A salesperson's
-- sales count in full in each region they cover; null region when they cover none.
WITH inv AS (
  SELECT o.orderid, o.employeeid, e.firstname || ' ' || e.lastname AS salesperson,
         year(o.orderdate)::INTEGER AS year,
         CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS extendedprice
  FROM orderdetails d
  JOIN customer_orders o ON o.orderid = d.orderid
  JOIN customers c ON c.customerid = o.customerid
  JOIN employees e ON e.employeeid = o.employeeid
  JOIN shippers s ON s.shipperid = o.shipvia
  JOIN products p ON p.productid = d.productid),
per_employee AS (
  SELECT employeeid, salesperson, year, count(DISTINCT orderid)::BIGINT AS orders,
         count(*)::BIGINT AS lines, CAST(sum(extendedprice) AS DECIMAL(38,4)) AS sales
  FROM inv GROUP BY employeeid, salesperson, year),
coverage AS (
  SELECT et.employeeid, t.regionid, count(DISTINCT t.territoryid)::BIGINT AS territories
  FROM employee_territories et JOIN territories t ON t.territoryid = et.territoryid
  GROUP BY et.employeeid, t.regionid)
SELECT p.employeeid, p.salesperson, c.regionid, coalesce(c.territories, 0)::BIGINT AS territories,
       p.year, p.orders, p.lines, p.sales
FROM per_employee p LEFT JOIN coverage c ON c.employeeid = p.employeeid
