"""Column expressions kept inside Spark's generated code (no Python UDFs)."""
