-- The key changes that may be made: the last per stored old key, to a free key that no other wants.
-- uses: uncontested_key_moves
WITH held (kind, held_key) AS (
  SELECT 'zip', zip::BIGINT FROM shop_city
  UNION ALL SELECT 'customer', customer_id FROM shop_customer
  UNION ALL SELECT 'order', order_id FROM shop_order
  UNION ALL SELECT 'product', product_id FROM shop_product
)
SELECT * FROM uncontested_key_moves u
WHERE EXISTS (FROM held h WHERE h.kind = u.kind AND held_key = old_key)
  AND NOT EXISTS (FROM held h WHERE h.kind = u.kind AND held_key = new_key)
