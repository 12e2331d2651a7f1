"""Column expressions: labels, flag bits, time buckets, text rendering, spec checks."""
