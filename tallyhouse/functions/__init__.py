"""Column expressions that define valid sales, calendar days and measures."""
