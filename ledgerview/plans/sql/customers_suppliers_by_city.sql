-- Distinct contact rows of customers and suppliers, tagged by relationship.
SELECT city, companyname, contactname, 'Customers' AS relationship FROM customers
UNION
SELECT city, companyname, contactname, 'Suppliers' AS relationship FROM suppliers
