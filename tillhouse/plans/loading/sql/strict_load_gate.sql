-- Fault counts per delivered table, and what readers see after an all-or-nothing load.
-- uses: clean_cities, clean_customers, clean_products, clean_orders, rollup_orderlines, check_primary_keys
WITH counts (table_name, delivered_rows, bad_id_rows, orphan_rows, stored_rows) AS (
  SELECT 'city', count(*), 0, 0, (SELECT count(*) FROM shop_city) FROM clean_cities
  UNION ALL
  SELECT 'customer', count(*), count(*) - count(customer_id),
         count(*) FILTER (zip NOT IN (SELECT zip FROM clean_cities)), (SELECT count(*) FROM shop_customer)
  FROM clean_customers
  UNION ALL
  SELECT 'product', count(*), count(*) - count(product_id), 0, (SELECT count(*) FROM shop_product)
  FROM clean_products
  UNION ALL
  SELECT 'order', count(*), count(*) FILTER (order_id IS NULL OR customer_id IS NULL),
         (SELECT count(customer_id) FROM clean_orders ANTI JOIN clean_customers USING (customer_id)),
         (SELECT count(*) FROM shop_order)
  FROM clean_orders
  UNION ALL
  SELECT 'orderline', count(*), (SELECT count(*) FROM raw_orderlines) - coalesce(sum(quantity), 0)::BIGINT,
         count(*) - (SELECT count(*) FROM rollup_orderlines
                     SEMI JOIN clean_orders USING (order_id) SEMI JOIN clean_products USING (product_id)),
         (SELECT count(*) FROM shop_orderline)
  FROM rollup_orderlines
), faults AS (
  SELECT *, (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM check_primary_keys k WHERE k.table_name = counts.table_name)
              AS duplicate_rows
  FROM counts
)
SELECT table_name, delivered_rows, bad_id_rows, duplicate_rows, orphan_rows,
       sum(bad_id_rows + duplicate_rows + orphan_rows) OVER () = 0 AS published,
       if(published, delivered_rows, stored_rows) AS visible_rows
FROM faults
