"""Column expressions for parsing, UTC date arithmetic, business rules and display formatting."""
