"""Column expressions that use no Python UDFs and never raise on malformed input."""
