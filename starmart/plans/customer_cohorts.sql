-- Customers by month of first order, and how many order again in each later month.
, a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM lines),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS c FROM a)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS customers
FROM c GROUP BY ALL
