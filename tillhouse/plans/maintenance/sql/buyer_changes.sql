-- Buyers that a product has only before, or only after, the feed.
-- uses: product_customers, buyers_after_changes
SELECT product_id, customer_id, 'gained' AS change_type
FROM buyers_after_changes ANTI JOIN product_customers USING (product_id, customer_id)
UNION ALL
SELECT product_id, customer_id, 'lost'
FROM product_customers ANTI JOIN buyers_after_changes USING (product_id, customer_id)
