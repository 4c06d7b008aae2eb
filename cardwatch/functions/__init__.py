"""Column expressions: decisions on probabilities, ids, JSON field parsing."""
