-- The orders of each customer with a stored city, in pages of 250.
-- uses: order_entries
WITH paged AS (
  SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) + 249) // 250 AS page
  FROM shop_customer SEMI JOIN shop_city USING (zip) LEFT JOIN order_entries USING (customer_id)
)
SELECT customer_id, page::INTEGER AS page_no, count(entry)::INTEGER AS n_entries,
       concat('[', string_agg(entry, ',' ORDER BY order_id), ']') AS orders
FROM paged GROUP BY customer_id, page
