-- Each state's open orders on every day on which one was placed or shipped.
-- uses: orders_in_states
WITH counted AS (
  SELECT *, (SELECT sum(quantity) FROM shop_orderline l WHERE l.order_id = o.order_id) AS units
  FROM orders_in_states o WHERE date_placed <= coalesce(date_shipped, date_placed)
), active_days AS (
  SELECT DISTINCT state_code, unnest([date_placed, date_shipped]) AS backlog_date FROM counted
), judged AS (
  SELECT *, date_placed <= backlog_date AND coalesce(date_shipped > backlog_date, true) AS is_open
  FROM active_days JOIN counted USING (state_code) WHERE backlog_date IS NOT NULL
)
SELECT state_code, backlog_date,
       count(*) FILTER (date_placed = backlog_date) AS n_placed,
       count(*) FILTER (date_shipped = backlog_date) AS n_shipped,
       count(*) FILTER (is_open) AS open_orders,
       coalesce(sum(units) FILTER (is_open), 0)::BIGINT AS open_units,
       min(date_placed) FILTER (is_open) AS oldest_open_date
FROM judged GROUP BY state_code, backlog_date
