-- Shipped orders (current row per order) and late shipments per shipper and ship year.
WITH current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY loadedat DESC) AS rn
    FROM customer_orders)
  WHERE rn = 1),
shipped AS (
  SELECT year(shippeddate)::INTEGER AS ship_year, shipvia,
         date_diff('day', CAST(requireddate AS DATE), CAST(shippeddate AS DATE)) AS late
  FROM current_rows WHERE shippeddate IS NOT NULL)
SELECT s.ship_year, s.shipvia, sh.companyname AS shippername, count(*)::BIGINT AS shipped_orders,
       count(*) FILTER (WHERE late > 0)::BIGINT AS late_orders,
       coalesce(sum(late) FILTER (WHERE late > 0), 0)::BIGINT AS days_late,
       (max(late) FILTER (WHERE late > 0))::INTEGER AS max_days_late
FROM shipped s LEFT JOIN shippers sh ON sh.shipperid = s.shipvia
GROUP BY ALL
