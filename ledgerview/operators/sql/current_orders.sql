-- The most recently loaded row of each order id.
SELECT orderid, customerid, employeeid, orderdate, requireddate, shippeddate, shipvia, freight,
       shipname, shipaddress, shipcity, shipregion, shippostalcode, shipcountry, loadedat
FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY loadedat DESC) AS rn
      FROM customer_orders)
WHERE rn = 1
