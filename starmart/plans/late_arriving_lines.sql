-- Per order month: lines, lines arriving over a day after their order's first delivery, max delay.
WITH f AS (SELECT order_id, ingested_at AS first, order_date FROM src_order
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, order_date) = 1),
l AS (SELECT DISTINCT * FROM src_order_details),
d AS (SELECT f.order_date,
             (epoch_us(l.ingested_at) - epoch_us(f.first)) / 3.6e9 AS h
      FROM l JOIN f ON f.order_id = l.order_id)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE h > 24) AS BIGINT) AS late_lines,
       max(h) AS max_delay_hours
FROM d GROUP BY ALL
