"""Column expressions and the calendar dimension."""
