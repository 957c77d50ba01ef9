"""Column expressions for log parsing, dates and timestamps, numeric operations and display formatting."""
