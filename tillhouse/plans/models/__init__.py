"""Forecasts, recommendations, segments and customer matching."""
