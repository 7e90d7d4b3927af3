-- Products by category with serving types: the integer flag as a boolean.
SELECT c.categoryname, p.productname, p.quantityperunit, p.unitsinstock,
       (p.discontinued <> 0) AS discontinued
FROM products p JOIN categories c ON c.categoryid = p.categoryid
WHERE p.discontinued <> 1
