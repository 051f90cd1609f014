"""Write, read and validate nested JSON reports."""
