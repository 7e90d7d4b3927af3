-- Order lines failing a rule, with the first rule they fail.
SELECT * FROM (
  SELECT d.orderid, d.productid, d.unitprice, d.quantity, d.discount, d.loadedat,
         CASE WHEN d.productid IS NULL THEN 'null_product'
              WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = d.productid) THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.orderid = d.orderid) THEN 'unknown_order'
              WHEN d.unitprice IS NULL OR d.quantity IS NULL OR d.discount IS NULL THEN 'null_amount'
         END AS reason
  FROM orderdetails d)
WHERE reason IS NOT NULL
