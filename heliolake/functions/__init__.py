"""Column expressions for UTC calendar arithmetic, JSON parsing and solar position."""
