"""Column expressions for payload text, JSON, CSV and timestamps, in batch or streaming queries."""
