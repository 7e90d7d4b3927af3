-- Active products (discontinued = 0) with a known category and its name.
SELECT p.productid, p.productname, p.supplierid, p.categoryid, p.quantityperunit,
       CAST(p.unitprice AS DECIMAL(12,2)) AS unitprice, p.unitsinstock, p.unitsonorder,
       p.reorderlevel, p.discontinued, c.categoryname
FROM products p JOIN categories c ON c.categoryid = p.categoryid
WHERE p.discontinued = 0
