"""Ingest raw deliveries into clean tables: cleaning, profiling, full loads and merges."""
