"""Primary keys and referential integrity: constraint checks, deletes and rekeying."""
