-- One wide row per valid order line.
SELECT order_id, product_id, price_per_unit, quantity, discount, order_date, shipped_date,
       freight_cost, customer_id, customer_name, customer_city, customer_country, personnel_id,
       first_name, last_name, shipper_id, shipper_name, product, category_id, category_name,
       supplier_id, supplier_name, supplier_city, supplier_country
FROM lines
