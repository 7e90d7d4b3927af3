-- Active products whose units in stock plus on order are at or below the reorder level.
SELECT p.productid, p.productname, c.categoryname, s.companyname AS suppliername,
       p.unitsinstock, p.unitsonorder, p.reorderlevel,
       p.reorderlevel - (p.unitsinstock + p.unitsonorder) AS shortfall
FROM products p
LEFT JOIN categories c ON c.categoryid = p.categoryid
LEFT JOIN suppliers s ON s.supplierid = p.supplierid
WHERE p.discontinued = 0 AND p.unitsinstock + p.unitsonorder <= p.reorderlevel
