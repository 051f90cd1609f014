-- Sales at four grains of state and month.
-- uses: orders_in_states, priced_lines
WITH sold AS (
  SELECT *, unnest(['state_month', 'state', 'month', 'total']) AS grain
  FROM orders_in_states JOIN priced_lines USING (order_id)
)
SELECT grain, if(starts_with(grain, 'state'), state_code, '') AS state_code,
       if(ends_with(grain, 'month'), coalesce(strftime(date_placed, '%Y-%m'), 'unknown'), '') AS order_month,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 2) AS revenue
FROM sold GROUP BY 1, 2, 3
