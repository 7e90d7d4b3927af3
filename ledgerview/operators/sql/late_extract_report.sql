-- Per load day: order and line rows loaded, those loaded more than one calendar
-- month after their order day, lines whose order is not on file, longest delay.
WITH order_days AS (
  SELECT orderid, min(CAST(orderdate AS DATE)) AS order_day
  FROM customer_orders GROUP BY orderid),
arrivals AS (
  SELECT CAST(loadedat AS DATE) AS load_day, CAST(orderdate AS DATE) AS order_day, 'order' AS kind
  FROM customer_orders
  UNION ALL
  SELECT CAST(d.loadedat AS DATE), od.order_day, 'line'
  FROM orderdetails d LEFT JOIN order_days od ON od.orderid = d.orderid),
marked AS (
  SELECT *, coalesce(load_day > order_day + INTERVAL 1 MONTH, false) AS late FROM arrivals)
SELECT load_day,
       count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_rows,
       count(*) FILTER (WHERE kind = 'order' AND late)::BIGINT AS late_order_rows,
       count(*) FILTER (WHERE kind = 'line')::BIGINT AS line_rows,
       count(*) FILTER (WHERE kind = 'line' AND late)::BIGINT AS late_line_rows,
       count(*) FILTER (WHERE kind = 'line' AND order_day IS NULL)::BIGINT AS lines_without_order,
       (max(date_diff('day', order_day, load_day)) FILTER (WHERE late))::INTEGER AS max_days_late
FROM marked GROUP BY load_day
