-- Frequent product sets, grown one product at a time together with the orders that hold them.
WITH RECURSIVE support AS (SELECT greatest(5, (count(DISTINCT order_id) + 1999) // 2000) AS needed FROM shop_orderline),
bundles (ids, holders) AS (
  SELECT [product_id], list(order_id) FROM shop_orderline
  GROUP BY product_id HAVING count(*) >= (SELECT needed FROM support)
  UNION ALL
  SELECT list_append(ids, product_id), list(order_id)
  FROM (SELECT ids, unnest(holders) AS order_id FROM bundles) JOIN shop_orderline USING (order_id)
  WHERE product_id > ids[-1]
  GROUP BY ids, product_id HAVING count(*) >= (SELECT needed FROM support)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, len(holders) AS n_baskets
FROM bundles WHERE len(ids) > 1
