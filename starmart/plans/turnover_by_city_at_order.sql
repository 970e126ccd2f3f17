-- Turnover by the customer's country and city as known on the day of the order.
, o AS (SELECT order_id, customer_id, order_date, sum(turnover) AS turnover FROM lines GROUP BY ALL),
placed AS (
    SELECT o.order_id, o.turnover, c.country, c.city FROM o JOIN src_customer c USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY o.order_id
        ORDER BY CAST(c.ingested_at AT TIME ZONE 'UTC' AS DATE) <= o.order_date DESC,
                 CASE WHEN CAST(c.ingested_at AT TIME ZONE 'UTC' AS DATE) <= o.order_date
                      THEN -epoch_us(c.ingested_at) ELSE epoch_us(c.ingested_at) END) = 1
)
SELECT country, city, count(*) AS orders, CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
FROM placed GROUP BY country, city
