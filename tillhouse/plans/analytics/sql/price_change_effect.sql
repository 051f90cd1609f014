-- Units sold in the 28 days before each price change and from it on.
-- uses: price_intervals
WITH steps AS (
  SELECT b.product_id, b.valid_from AS change_date, a.price AS old_price, b.price AS new_price
  FROM price_intervals a JOIN price_intervals b ON b.product_id = a.product_id AND b.version_no = a.version_no + 1
), sold AS (
  SELECT product_id, date_placed, sum(quantity) AS units
  FROM shop_orderline JOIN shop_order USING (order_id) GROUP BY ALL
)
SELECT product_id, change_date, old_price, new_price,
       coalesce(sum(units) FILTER (date_placed - change_date BETWEEN -28 AND -1), 0)::BIGINT AS units_before,
       coalesce(sum(units) FILTER (date_placed - change_date BETWEEN 0 AND 27), 0)::BIGINT AS units_after
FROM steps LEFT JOIN sold USING (product_id) GROUP BY ALL
