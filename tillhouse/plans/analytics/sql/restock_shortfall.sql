-- Stock against waiting orders and the last 90 days' sales.
WITH demand AS (
  SELECT product_id, available_quantity,
         coalesce(sum(quantity) FILTER (date_shipped IS NULL), 0)::BIGINT AS pending_units,
         coalesce(sum(quantity) FILTER (date_placed > (SELECT max(date_placed) - 90 FROM shop_order)), 0)::BIGINT
           AS recent_units
  FROM shop_product LEFT JOIN (shop_orderline JOIN shop_order USING (order_id)) USING (product_id)
  GROUP BY product_id, available_quantity
)
SELECT *, greatest(pending_units - available_quantity, 0) AS shortfall,
       CASE WHEN recent_units > 0 THEN 90 * greatest(available_quantity - pending_units, 0) // recent_units END
         AS days_of_cover
FROM demand
