-- Each product's buyers without the erased customers, and the lines that it loses.
-- uses: purchases
WITH buyers AS (
  SELECT product_id, customer_id, customer_name, count(*) AS n_lines,
         EXISTS (FROM key_changes k WHERE op = 'D' AND k.customer_id = purchases.customer_id) AS erased
  FROM purchases GROUP BY product_id, customer_id, customer_name
)
SELECT product_id,
       coalesce(string_agg(customer_id || ' ' || customer_name, ', ' ORDER BY customer_id) FILTER (NOT erased), '')
         AS customers,
       coalesce(sum(n_lines) FILTER (erased), 0)::BIGINT AS lines_removed
FROM shop_product LEFT JOIN buyers USING (product_id)
GROUP BY product_id
