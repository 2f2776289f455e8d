"""Column expressions: parsing raw feed text, time buckets and money arithmetic."""
