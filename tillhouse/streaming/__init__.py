"""Structured Streaming jobs that keep a store up to date. Each micro-batch is published atomically, exactly once."""
