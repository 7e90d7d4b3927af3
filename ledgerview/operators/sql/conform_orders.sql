-- Raw order rows with calendar dates and exact freight.
SELECT orderid, customerid, employeeid, CAST(orderdate AS DATE) AS orderdate,
       CAST(requireddate AS DATE) AS requireddate, CAST(shippeddate AS DATE) AS shippeddate,
       shipvia, CAST(freight AS DECIMAL(12,2)) AS freight, shipname, shipaddress, shipcity,
       shipregion, shippostalcode, shipcountry, loadedat
FROM customer_orders
