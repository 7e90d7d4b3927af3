-- Id and name of active products.
SELECT productid, productname FROM products WHERE discontinued = 0
