"""Column expressions: text, time and strict JSON."""
