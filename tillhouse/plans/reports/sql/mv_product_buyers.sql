-- The stored buyers table equals the view.
-- uses: product_buyers
SELECT * FROM product_buyers
