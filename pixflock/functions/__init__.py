"""Column expressions, and the small NumPy kernels that operators run inside tasks."""
