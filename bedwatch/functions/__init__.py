"""Column expressions that clean and validate raw feed text."""
