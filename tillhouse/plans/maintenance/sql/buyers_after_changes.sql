-- Each stored product's distinct buyers after the whole feed.
-- uses: apply_orderline_changes, named_orders
SELECT DISTINCT product_id, customer_id, customer_name
FROM apply_orderline_changes JOIN named_orders USING (order_id) SEMI JOIN shop_product USING (product_id)
