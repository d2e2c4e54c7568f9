"""Column expressions shared by the operators: calendar parts, buckets and sample moments."""
