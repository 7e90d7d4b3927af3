WITH keyed AS (
    SELECT
        *,
        CASE WHEN companyname IS NULL OR contactname IS NULL OR city IS NULL THEN row(customerid, NULL, NULL, NULL)
             ELSE row(NULL, lower(trim(companyname)), lower(trim(contactname)), lower(trim(city))) END AS account_key
    FROM customers
),
accounts AS (
    SELECT account_key, min(customerid) AS account_id, arg_min(companyname, customerid) AS companyname,
           list(customerid ORDER BY customerid) AS customer_ids
    FROM keyed
    GROUP BY account_key
),
latest_orders AS (
    SELECT DISTINCT ON (orderid) orderid, customerid FROM customer_orders ORDER BY orderid, loadedat DESC
),
latest_lines AS (
    SELECT DISTINCT ON (orderid, productid) *
    FROM orderdetails
    WHERE productid IS NOT NULL
    ORDER BY orderid, productid, loadedat DESC, unitprice DESC NULLS LAST, quantity DESC NULLS LAST, discount DESC NULLS LAST
),
goods AS (
    SELECT orderid, sum(unitprice::DECIMAL(12,2) * quantity * (1 - discount::DECIMAL(4,2))) AS goods
    FROM latest_lines
    GROUP BY orderid
),
owned AS (
    SELECT
        orderid,
        coalesce(
            (SELECT c.customerid FROM customers c WHERE c.customerid = o.customerid),
            (SELECT min(c.customerid) FROM customers c WHERE lower(trim(c.customerid)) = lower(trim(o.customerid)))
        ) AS customerid
    FROM latest_orders o
)
SELECT account_id, a.companyname, customer_ids, count(o.orderid) AS orders, sum(goods)::DECIMAL(38,4) AS sales
FROM accounts a
JOIN keyed k ON k.account_key = a.account_key
LEFT JOIN owned o ON o.customerid = k.customerid
LEFT JOIN goods USING (orderid)
GROUP BY account_id, a.companyname, customer_ids
