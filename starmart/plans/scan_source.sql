-- Every delivered row of the order extract, unchanged.
SELECT * FROM src_order
