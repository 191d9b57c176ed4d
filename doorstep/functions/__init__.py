"""Column expressions: local time, labels, lenient parsing and accuracy metrics."""
