"""Column expressions: pattern matching, information measures, hashing, UTC dates."""
