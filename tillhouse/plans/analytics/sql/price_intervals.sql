-- The runs of days during which each price held.
WITH prices AS (
  SELECT product_id, NULL::DATE AS valid_from, current_price AS price FROM shop_product
  UNION ALL
  SELECT product_id, ts::DATE + 1, arg_max(new_price, seq)
  FROM price_updates SEMI JOIN shop_product USING (product_id) WHERE ts IS NOT NULL GROUP BY 1, 2
), runs AS (
  SELECT * FROM prices
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, row_number() OVER in_time::INTEGER AS version_no, price, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM runs WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
