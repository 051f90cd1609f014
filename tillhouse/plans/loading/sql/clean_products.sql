-- One typed product per raw row.
-- uses: ids_read, numbers_read
SELECT i.number AS product_id,
       coalesce(left(trim(pname, ' '), 128), '') AS product_name,
       coalesce(p.fitted, 0)::DECIMAL(6, 2) AS current_price,
       coalesce(q.fitted, 0)::INTEGER AS available_quantity
FROM raw_products
LEFT JOIN ids_read i ON i.raw_value = id
LEFT JOIN numbers_read p ON p.column_name = 'price' AND p.raw_value = price
LEFT JOIN numbers_read q ON q.column_name = 'qoh' AND q.raw_value = qoh
