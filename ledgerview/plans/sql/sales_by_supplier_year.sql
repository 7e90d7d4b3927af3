-- Sales per order year and supplier of the products sold, with the number of products.
WITH per_product AS (
  SELECT year(o.orderdate)::INTEGER AS year, p.productid, p.supplierid,
         CAST(sum(CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS sales
  FROM orderdetails d
  JOIN customer_orders o ON o.orderid = d.orderid
  JOIN products p ON p.productid = d.productid
  WHERE o.orderdate IS NOT NULL
  GROUP BY ALL)
SELECT pp.year, pp.supplierid, s.companyname AS suppliername, count(*)::BIGINT AS products,
       CAST(sum(pp.sales) AS DECIMAL(38,4)) AS sales
FROM per_product pp LEFT JOIN suppliers s ON s.supplierid = pp.supplierid
GROUP BY pp.year, pp.supplierid, s.companyname
