-- The buyers view after the whole feed.
-- uses: buyers_after_changes
SELECT product_id, product_name,
       coalesce(string_agg(customer_id || ' ' || customer_name, ', ' ORDER BY customer_id), '') AS customers
FROM shop_product LEFT JOIN buyers_after_changes USING (product_id)
GROUP BY ALL
