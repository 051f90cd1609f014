-- Each product's price, history, lines and buyers after both feeds.
-- uses: apply_price_updates, price_history, apply_orderline_changes, buyer_lists_after_changes
SELECT product_id, current_price,
       (SELECT count(*) FROM price_history h WHERE h.product_id = p.product_id) AS n_price_changes,
       (SELECT count(*) FROM apply_orderline_changes l WHERE l.product_id = p.product_id) AS n_lines,
       customers
FROM apply_price_updates p JOIN buyer_lists_after_changes USING (product_id)
