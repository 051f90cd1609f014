-- The faulty changes found by replaying each line's changes one at a time.
WITH RECURSIVE changes AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY seq) AS turn,
         CASE WHEN op = 'D' THEN NULL
              WHEN op <> 'I' THEN 'bad_op'
              WHEN order_id NOT IN (SELECT order_id FROM shop_order) THEN 'unknown_order'
              WHEN product_id NOT IN (SELECT product_id FROM shop_product) THEN 'unknown_product'
              WHEN quantity IS NULL THEN 'no_quantity' END AS flaw
  FROM (SELECT DISTINCT * FROM orderline_changes)
), replay (order_id, product_id, turn, seq, problem, present) AS (
  SELECT order_id, product_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, l.quantity IS NOT NULL
  FROM changes LEFT JOIN shop_orderline l USING (order_id, product_id) WHERE turn = 1
  UNION ALL
  SELECT c.order_id, c.product_id, c.turn, c.seq,
         coalesce(flaw, CASE WHEN op = 'I' AND r.present THEN 'duplicate_key'
                             WHEN op = 'D' AND NOT r.present THEN 'absent_line' END) AS fault,
         if(fault IS NULL, op = 'I', r.present)
  FROM replay r JOIN changes c ON c.order_id = r.order_id AND c.product_id = r.product_id AND c.turn = r.turn + 1
)
SELECT seq, order_id, product_id, problem FROM replay WHERE problem IS NOT NULL
