-- Activity and revenue per cohort and months since its first.
-- uses: order_totals
WITH dated AS (
  SELECT *, date_trunc('month', min(date_placed) OVER (PARTITION BY customer_id))::DATE AS cohort_month
  FROM order_totals SEMI JOIN shop_customer USING (customer_id) WHERE date_placed IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, date_placed)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(order_total)::DECIMAL(28, 2) AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY ALL
