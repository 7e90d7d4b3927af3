WITH baskets AS (
    SELECT DISTINCT orderid, productid
    FROM orderdetails
    WHERE productid IN (SELECT productid FROM products)
),
held AS (
    SELECT productid, productname, count(*) AS orders
    FROM baskets JOIN products USING (productid)
    GROUP BY productid, productname
),
pairs AS (
    SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.orderid = b.orderid AND a.productid < b.productid
    GROUP BY a.productid, b.productid
    HAVING count(*) >= 2
)
SELECT
    product_a, product_b, a.productname AS productname_a, b.productname AS productname_b,
    orders_together, a.orders AS orders_a, b.orders AS orders_b,
    orders_together * (SELECT count(DISTINCT orderid) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs
JOIN held a ON a.productid = product_a
JOIN held b ON b.productid = product_b
