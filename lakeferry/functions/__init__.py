"""Column expressions for request parsing, JSON serialization, sort keys and time arithmetic."""
