-- Current orders whose required or shipped date lies strictly before the order date.
, d AS (
    SELECT order_id, 'required_date' AS column_name, order_date, required_date AS other_date
    FROM cur_order WHERE required_date < order_date
    UNION ALL
    SELECT order_id, 'shipped_date', order_date, shipped_date FROM cur_order WHERE shipped_date < order_date
)
SELECT order_id, column_name, order_date, other_date FROM d
