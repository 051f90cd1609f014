-- Each customer's id after following the renumbering requests one at a time.
WITH RECURSIVE moves AS (
  SELECT DISTINCT seq, customer_id AS old_id, new_customer_id AS new_id
  FROM key_changes WHERE op = 'U' AND new_customer_id IS NOT NULL
), walk (customer_id, held, since, hops) AS (
  SELECT customer_id, customer_id, NULL::BIGINT, 0 FROM shop_customer
  UNION ALL
  SELECT customer_id, arg_min(new_id, seq), min(seq), hops + 1
  FROM walk JOIN moves ON old_id = held AND (since IS NULL OR seq > since)
  GROUP BY customer_id, hops
), ends AS (
  SELECT customer_id, arg_max(held, hops) AS final_id, max(hops) AS hops FROM walk GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY final_id) > 1 AS collides FROM ends
