"""Column expressions and small NumPy kernels that run on bounded batches of data within a task."""
