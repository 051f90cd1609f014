"""Analyses of sales, prices, stock, baskets and customers."""
