-- Products not flagged discontinued = 1 (null excluded), with category name.
SELECT c.categoryname, p.productname, p.quantityperunit, p.unitsinstock, p.discontinued
FROM products p JOIN categories c ON c.categoryid = p.categoryid
WHERE p.discontinued <> 1
