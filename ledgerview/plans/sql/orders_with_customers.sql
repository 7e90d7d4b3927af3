-- Every order row whose customer id matches a customer exactly.
SELECT o.orderid, o.customerid, o.employeeid, CAST(o.orderdate AS DATE) AS orderdate,
       CAST(o.requireddate AS DATE) AS requireddate, CAST(o.shippeddate AS DATE) AS shippeddate,
       o.shipvia, CAST(o.freight AS DECIMAL(12,2)) AS freight, o.shipname, o.shipaddress,
       o.shipcity, o.shipregion, o.shippostalcode, o.shipcountry,
       c.companyname, c.address, c.city, c.region, c.postalcode, c.country
FROM customer_orders o JOIN customers c ON c.customerid = o.customerid
