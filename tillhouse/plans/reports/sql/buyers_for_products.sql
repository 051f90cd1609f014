-- The buyers of the products that the key change feed mentions.
-- uses: product_customers
SELECT product_id, product_name, count(customer_id) AS n_buyers,
       coalesce(string_agg(customer_id || ' ' || customer_name, ', ' ORDER BY customer_id), '') AS customers
FROM shop_product SEMI JOIN key_changes USING (product_id) LEFT JOIN product_customers USING (product_id)
GROUP BY ALL
