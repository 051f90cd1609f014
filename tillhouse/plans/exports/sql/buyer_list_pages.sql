-- Each product's buyers in pages of 250.
-- uses: buyer_entries
WITH paged AS (
  SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY customer_id) + 249) // 250 AS page
  FROM shop_product LEFT JOIN buyer_entries USING (product_id)
)
SELECT product_id, page::INTEGER AS page_no, count(entry)::INTEGER AS n_entries,
       concat('[', string_agg(entry, ',' ORDER BY customer_id), ']') AS customers
FROM paged GROUP BY product_id, page
