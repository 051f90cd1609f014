-- The products that lose a buyer when the requested orders are deleted.
-- uses: purchases
WITH buyers AS (
  SELECT product_id, customer_id, customer_name, bool_or(deleted IS NULL) AS stays
  FROM purchases SEMI JOIN shop_product USING (product_id)
  LEFT JOIN (SELECT DISTINCT order_id, true AS deleted FROM key_changes WHERE op = 'D') USING (order_id)
  GROUP BY ALL
)
SELECT product_id, count(*) AS stored_buyers, count(*) FILTER (stays) AS live_buyers,
       coalesce(string_agg(customer_id || ' ' || customer_name, ', ' ORDER BY customer_id) FILTER (stays), '')
         AS live_customers
FROM buyers GROUP BY product_id HAVING live_buyers < stored_buyers
