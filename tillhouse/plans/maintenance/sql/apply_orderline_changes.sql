-- The order lines after the whole feed.
-- uses: counting_line_changes
WITH versions AS (
  SELECT order_id, product_id, quantity, seq AS last_seq, op FROM counting_line_changes
  UNION ALL
  SELECT order_id, product_id, quantity, NULL, 'I' FROM shop_orderline
)
SELECT * EXCLUDE (op) FROM versions
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY last_seq DESC NULLS LAST) = 1 AND op = 'I'
