"""Column expressions: payload checks, XML extraction and value conversion."""
