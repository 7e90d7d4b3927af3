-- Products priced strictly above the exact mean of all non-null list prices.
SELECT productname, CAST(unitprice AS DECIMAL(12,2)) AS unitprice
FROM products
WHERE CAST(unitprice AS DECIMAL(12,2)) * (SELECT count(unitprice) FROM products)
      > (SELECT sum(CAST(unitprice AS DECIMAL(12,2))) FROM products)
