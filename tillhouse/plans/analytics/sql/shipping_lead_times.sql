-- Days until shipping per state and month, with percentiles picked from the sorted days.
-- uses: orders_in_states
WITH cells AS (
  SELECT state_code, date_trunc('month', date_placed)::DATE AS order_month, count(*) AS n_orders,
         count(*) - count(date_shipped) AS n_unshipped, count(*) FILTER (date_shipped < date_placed) AS n_backwards,
         list_sort(list((date_shipped - date_placed)::INTEGER) FILTER (date_shipped >= date_placed)) AS waits
  FROM orders_in_states WHERE date_placed IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (waits), list_avg(waits) AS mean_days,
       waits[(len(waits) + 1) // 2] AS median_days, waits[(9 * len(waits) + 9) // 10] AS p90_days
FROM cells
