WITH loads AS (
    SELECT DISTINCT * FROM customer_orders
),
compared AS (
    SELECT
        *,
        row(customerid, employeeid, orderdate, requireddate, shippeddate, shipvia, freight, shipname, shipaddress, shipcity, shipregion, shippostalcode, shipcountry) IS DISTINCT FROM lag(row(customerid, employeeid, orderdate, requireddate, shippeddate, shipvia, freight, shipname, shipaddress, shipcity, shipregion, shippostalcode, shipcountry)) OVER (PARTITION BY orderid ORDER BY loadedat) AS changed
    FROM loads
)
SELECT
    orderid,
    CAST(row_number() OVER by_load AS INTEGER) AS state_number,
    loadedat AS valid_from,
    lead(loadedat) OVER by_load AS valid_to,
    customerid, employeeid, orderdate, requireddate, shippeddate, shipvia, freight, shipname, shipaddress, shipcity, shipregion, shippostalcode, shipcountry
FROM compared
WHERE changed
WINDOW by_load AS (PARTITION BY orderid ORDER BY loadedat)
