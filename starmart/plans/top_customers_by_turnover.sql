-- The ten customers with the highest turnover.
, c AS (SELECT customer_id, customer_name AS name, customer_country AS country,
               CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
        FROM lines GROUP BY customer_id, customer_name, customer_city, customer_country)
SELECT CAST(row_number() OVER (ORDER BY total_turnover DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, country, total_turnover
FROM c ORDER BY total_turnover DESC, customer_id LIMIT 10
