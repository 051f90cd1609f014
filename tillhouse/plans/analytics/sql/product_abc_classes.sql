-- The catalog ranked and classed by revenue.
-- uses: product_revenue
WITH ranked AS (
  SELECT product_id, total_revenue AS revenue, row_number() OVER best_first AS rank_no,
         sum(total_revenue) OVER best_first::DECIMAL(28, 2) AS cumulative_revenue,
         sum(greatest(total_revenue, 0)) OVER ()::DECIMAL(28, 2) AS total
  FROM product_revenue WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN cumulative_revenue - revenue < total * 0.80 THEN 'A'
            WHEN cumulative_revenue - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
