-- One row per matching (order row, order line) with all six lookups found.
SELECT o.shipname, o.shipaddress, o.shipcity, o.shipregion, o.shippostalcode, o.shipcountry,
       o.customerid, c.companyname AS customername, c.address, c.city, c.region, c.postalcode,
       c.country, e.firstname || ' ' || e.lastname AS salesperson, o.orderid,
       CAST(o.orderdate AS DATE) AS orderdate, CAST(o.requireddate AS DATE) AS requireddate,
       CAST(o.shippeddate AS DATE) AS shippeddate, s.companyname AS shippername,
       d.productid, p.productname, CAST(d.unitprice AS DECIMAL(12,2)) AS unitprice, d.quantity,
       CAST(d.discount AS DECIMAL(4,2)) AS discount,
       CAST(CAST(d.unitprice AS DECIMAL(12,2)) * d.quantity * (1 - CAST(d.discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS extendedprice,
       CAST(o.freight AS DECIMAL(12,2)) AS freight
FROM orderdetails d
JOIN customer_orders o ON o.orderid = d.orderid
JOIN customers c ON c.customerid = o.customerid
JOIN employees e ON e.employeeid = o.employeeid
JOIN shippers s ON s.shipperid = o.shipvia
JOIN products p ON p.productid = d.productid
