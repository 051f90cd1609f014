-- Rolled-up lines with their outcome in a full load.
-- uses: rollup_orderlines, screened_orders, screened_products
SELECT *, if(order_id IN (SELECT o.order_id FROM screened_orders o WHERE o.outcome = 'loaded')
             AND product_id IN (SELECT p.product_id FROM screened_products p WHERE p.outcome = 'loaded'),
             'loaded', 'orphan') AS outcome
FROM rollup_orderlines
