-- Failing raw rows per table and integrity check.
SELECT 'customers' AS table_name, 'repeated_key' AS check_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customers
         WHERE customerid IS NOT NULL GROUP BY customerid HAVING count(*) > 1))::BIGINT AS failing_rows
UNION ALL SELECT 'products', 'unknown_category',
       (SELECT count(*) FROM products p WHERE p.categoryid IS NULL
         OR NOT EXISTS (SELECT 1 FROM categories c WHERE c.categoryid = p.categoryid))::BIGINT
UNION ALL SELECT 'products', 'unknown_supplier',
       (SELECT count(*) FROM products p WHERE p.supplierid IS NULL
         OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplierid = p.supplierid))::BIGINT
UNION ALL SELECT 'products', 'null_price',
       (SELECT count(*) FROM products WHERE unitprice IS NULL)::BIGINT
UNION ALL SELECT 'customer_orders', 'repeated_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_orders
         WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'customer_orders', 'unknown_customer',
       (SELECT count(*) FROM customer_orders o WHERE o.customerid IS NULL
         OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customerid = o.customerid))::BIGINT
UNION ALL SELECT 'customer_orders', 'unknown_employee',
       (SELECT count(*) FROM customer_orders o WHERE o.employeeid IS NULL
         OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.employeeid = o.employeeid))::BIGINT
UNION ALL SELECT 'customer_orders', 'unknown_shipper',
       (SELECT count(*) FROM customer_orders o WHERE o.shipvia IS NULL
         OR NOT EXISTS (SELECT 1 FROM shippers s WHERE s.shipperid = o.shipvia))::BIGINT
UNION ALL SELECT 'orderdetails', 'unknown_order',
       (SELECT count(*) FROM orderdetails d WHERE d.orderid IS NULL
         OR NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.orderid = d.orderid))::BIGINT
UNION ALL SELECT 'orderdetails', 'unknown_product',
       (SELECT count(*) FROM orderdetails d WHERE d.productid IS NULL
         OR NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = d.productid))::BIGINT
UNION ALL SELECT 'orderdetails', 'repeated_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM orderdetails
         WHERE orderid IS NOT NULL AND productid IS NOT NULL
         GROUP BY orderid, productid HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'orderdetails', 'null_amount_input',
       (SELECT count(*) FROM orderdetails
         WHERE unitprice IS NULL OR quantity IS NULL OR discount IS NULL)::BIGINT
UNION ALL SELECT 'employees', 'unknown_manager',
       (SELECT count(*) FROM employees e WHERE e.reportsto IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employeeid = e.reportsto))::BIGINT
