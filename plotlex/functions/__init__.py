"""Column expressions built from native Spark functions, and a few NumPy helpers for the models."""
