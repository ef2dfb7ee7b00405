"""Column expressions: calendar attributes, date and time keys, predicates."""
