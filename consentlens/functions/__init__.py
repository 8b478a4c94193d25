"""Column expressions over events and consent tokens (all built-in Spark expressions)."""
