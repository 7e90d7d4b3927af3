-- Raw order lines with exact price and discount and the discounted amount.
SELECT orderid, productid, CAST(unitprice AS DECIMAL(12,2)) AS unitprice, quantity,
       CAST(discount AS DECIMAL(4,2)) AS discount, loadedat,
       CAST(CAST(unitprice AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(4,2))) AS DECIMAL(38,4)) AS amount
FROM orderdetails
