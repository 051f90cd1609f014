-- Each product's order history in pages of 250.
-- uses: history_entries
WITH paged AS (
  SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY order_id) + 249) // 250 AS page
  FROM shop_product LEFT JOIN history_entries USING (product_id)
)
SELECT product_id, page::INTEGER AS page_no, count(entry)::INTEGER AS n_entries,
       concat('[', string_agg(entry, ',' ORDER BY order_id), ']') AS order_history
FROM paged GROUP BY product_id, page
