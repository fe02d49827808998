"""Column expressions for reading log fields and casting their values."""
