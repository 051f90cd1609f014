-- The products at the price of their last update.
SELECT product_id, product_name, coalesce(arg_max(new_price, seq), p.current_price) AS current_price,
       available_quantity, max(seq) AS last_seq
FROM shop_product p LEFT JOIN price_updates USING (product_id)
GROUP BY product_id, product_name, p.current_price, available_quantity
