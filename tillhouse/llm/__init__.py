"""Text and embedding preprocessing for LLM training data. Nothing else in the library depends on this package."""
