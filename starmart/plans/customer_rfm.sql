-- Per customer: last order date, days since it, distinct orders and turnover.
, d AS (SELECT max(order_date) AS day FROM lines)
SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT day FROM d) - max(order_date) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(turnover) AS DECIMAL(25,2)) AS turnover
FROM lines GROUP BY customer_id
