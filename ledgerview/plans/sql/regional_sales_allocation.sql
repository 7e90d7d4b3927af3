WITH invoiced AS (
    SELECT o.employeeid, year(o.orderdate) AS year,
           sum(d.unitprice::DECIMAL(12,2) * d.quantity * (1 - d.discount::DECIMAL(4,2))) AS sales
    FROM orderdetails d
    JOIN customer_orders o ON o.orderid = d.orderid
    JOIN customers c ON c.customerid = o.customerid
    JOIN employees e ON e.employeeid = o.employeeid
    JOIN products p ON p.productid = d.productid
    JOIN shippers s ON s.shipperid = o.shipvia
    GROUP BY 1, 2
),
covered AS (
    SELECT employeeid, regionid, count(*) AS n
    FROM (SELECT DISTINCT employeeid, territoryid FROM employee_territories)
    JOIN territories USING (territoryid)
    GROUP BY 1, 2
),
shares AS (
    SELECT employeeid, regionid, n / sum(n) OVER (PARTITION BY employeeid) AS share FROM covered
)
SELECT s.regionid::BIGINT AS regionid, trim(r.regiondescription) AS region, i.year::INTEGER AS year,
       count(DISTINCT i.employeeid) AS employees, round(sum(i.sales::DOUBLE * coalesce(s.share, 1)), 6) AS sales
FROM invoiced i
LEFT JOIN shares s ON s.employeeid = i.employeeid
LEFT JOIN regions r ON r.regionid = s.regionid
GROUP BY 1, 2, 3
