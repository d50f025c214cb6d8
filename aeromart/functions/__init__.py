"""Column expressions for keys, wall-clock time, calendar labels, text and wind."""
