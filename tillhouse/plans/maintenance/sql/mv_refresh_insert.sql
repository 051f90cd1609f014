-- The buyers view rebuilt over the stored lines and the feed's inserts.
-- uses: counting_line_changes, named_orders
WITH inserts AS (SELECT * FROM counting_line_changes WHERE op = 'I'),
buyers AS (
  SELECT DISTINCT product_id, customer_id, customer_name
  FROM (FROM shop_orderline UNION ALL BY NAME FROM inserts) JOIN named_orders USING (order_id)
)
SELECT product_id, product_name,
       coalesce(string_agg(customer_id || ' ' || customer_name, ', ' ORDER BY customer_id), '') AS customers,
       product_id IN (SELECT product_id FROM inserts) AS refreshed
FROM shop_product LEFT JOIN buyers USING (product_id)
GROUP BY product_id, product_name
