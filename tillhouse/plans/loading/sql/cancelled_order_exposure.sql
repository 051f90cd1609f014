-- Each uniquely delivered product's units, and its sales in cancelled orders.
-- uses: ids_read, clean_products, rollup_orderlines
WITH cancelled AS (
  SELECT DISTINCT number AS order_id, true AS is_cancelled
  FROM raw_orders JOIN ids_read ON raw_value = oid
  WHERE lower(trim(shipped, ' ')) = 'cancelled'
), products AS (
  SELECT * FROM clean_products WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
)
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(is_cancelled) AS cancelled_orders,
       coalesce(sum(quantity) FILTER (is_cancelled), 0)::BIGINT AS cancelled_units,
       (cancelled_units * current_price)::DECIMAL(28, 2) AS cancelled_revenue
FROM products LEFT JOIN rollup_orderlines USING (product_id) LEFT JOIN cancelled USING (order_id)
GROUP BY product_id, current_price
