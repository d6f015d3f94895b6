"""Column expressions for parsing and normalizing statement and ledger fields."""
