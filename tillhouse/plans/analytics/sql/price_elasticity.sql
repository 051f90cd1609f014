-- The least-squares slope of log units on log price, for products whose price has varied enough.
-- uses: revenue_at_order_price
WITH months AS (
  SELECT product_id, units, ((revenue_then * 100)::HUGEINT * 2 + units) // (2 * units) AS cents
  FROM revenue_at_order_price WHERE units > 0
), fits AS (
  SELECT product_id, count(*)::INTEGER AS n_months, regr_slope(ln(units), ln(cents / 100)) AS slope
  FROM months WHERE cents > 0 GROUP BY product_id HAVING count(*) >= 6 AND max(cents) * 100 >= min(cents) * 105
)
SELECT product_id, n_months, if(abs(slope) < 0.000001, 0, slope) AS elasticity FROM fits
