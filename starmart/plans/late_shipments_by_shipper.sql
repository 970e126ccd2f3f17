-- Per shipper: valid orders, late orders, their share and mean delay in days.
SELECT o.shipper_id, s.company_name AS shipper_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE shipped_date > required_date) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE shipped_date > required_date) AS DOUBLE) / count(*) AS late_share,
       avg(CAST(shipped_date - required_date AS DOUBLE)) FILTER (WHERE shipped_date > required_date)
           AS mean_days_late
FROM v_order o JOIN v_shipper s ON s.shipper_id = o.shipper_id
GROUP BY o.shipper_id, s.company_name
