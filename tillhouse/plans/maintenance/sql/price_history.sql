-- Every update that changes a stored product's price, numbered in feed order.
WITH chained AS (
  SELECT *, lag(new_price, 1, current_price) OVER (PARTITION BY product_id ORDER BY seq) AS old_price
  FROM (SELECT DISTINCT * FROM price_updates) JOIN shop_product USING (product_id)
)
SELECT row_number() OVER (ORDER BY seq) AS history_id, old_price, new_price,
       coalesce(ts, TIMESTAMP '2025-02-01 00:00:00') AS ts, product_id
FROM chained WHERE old_price <> new_price
