"""Retail order pipelines on Spark: CSV ingestion, data integrity maintenance, and reporting."""

__version__ = "0.1.0"
