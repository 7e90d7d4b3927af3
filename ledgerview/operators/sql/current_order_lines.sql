-- Latest line per (order, product); ties go to the highest price, quantity, discount.
SELECT orderid, productid, unitprice, quantity, discount, loadedat
FROM (SELECT *, row_number() OVER (
        PARTITION BY orderid, productid
        ORDER BY loadedat DESC NULLS LAST, unitprice DESC NULLS LAST,
                 quantity DESC NULLS LAST, discount DESC NULLS LAST) AS rn
      FROM orderdetails WHERE productid IS NOT NULL)
WHERE rn = 1
