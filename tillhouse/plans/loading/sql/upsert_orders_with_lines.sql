-- All orders, with the size of their lines, after a whole delivery has been merged in.
-- uses: screened_orders, rollup_orderlines, upsert_customers, upsert_products
WITH accepted AS (
  SELECT * EXCLUDE (outcome) FROM screened_orders SEMI JOIN upsert_customers USING (customer_id)
  WHERE outcome IN ('loaded', 'orphan')
), all_orders AS (
  SELECT *, if(order_id IN (SELECT order_id FROM shop_order), 'replaced', 'inserted') AS action FROM accepted
  UNION ALL
  SELECT *, 'kept' FROM shop_order ANTI JOIN accepted USING (order_id)
), all_lines AS (
  SELECT * FROM rollup_orderlines SEMI JOIN accepted USING (order_id) SEMI JOIN upsert_products USING (product_id)
  UNION ALL
  SELECT * FROM shop_orderline ANTI JOIN accepted USING (order_id)
)
SELECT order_id, date_placed, date_shipped, customer_id,
       count(quantity) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units, action
FROM all_orders LEFT JOIN all_lines USING (order_id)
GROUP BY ALL
