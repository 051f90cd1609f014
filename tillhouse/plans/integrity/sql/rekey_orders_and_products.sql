-- Each order line after order and product ids have been changed.
-- uses: accepted_key_moves
SELECT l.order_id AS old_order_id, l.product_id AS old_product_id,
       coalesce(o.new_key, l.order_id) AS order_id, coalesce(p.new_key, l.product_id) AS product_id, quantity
FROM shop_orderline l
LEFT JOIN accepted_key_moves o ON o.kind = 'order' AND o.old_key = l.order_id
LEFT JOIN accepted_key_moves p ON p.kind = 'product' AND p.old_key = l.product_id
