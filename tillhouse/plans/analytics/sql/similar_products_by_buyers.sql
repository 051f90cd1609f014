-- Product pairs whose buyers overlap by 30% or more, by brute force.
-- uses: product_customers
WITH counted AS (
  SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS n FROM product_customers QUALIFY n >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING 10 * count(*) >= 3 * (a.n + b.n - count(*))
