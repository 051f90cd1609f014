-- The buyers view rebuilt over the stored lines that the feed does not delete.
-- uses: named_orders
WITH removed AS (
  FROM shop_orderline SEMI JOIN (FROM orderline_changes WHERE op = 'D') USING (order_id, product_id)
), buyers AS (
  SELECT DISTINCT product_id, customer_id, customer_name
  FROM (FROM shop_orderline EXCEPT FROM removed) JOIN named_orders USING (order_id)
)
SELECT product_id, product_name,
       coalesce(string_agg(customer_id || ' ' || customer_name, ', ' ORDER BY customer_id), '') AS customers,
       product_id IN (SELECT product_id FROM removed) AS refreshed
FROM shop_product LEFT JOIN buyers USING (product_id)
GROUP BY product_id, product_name
