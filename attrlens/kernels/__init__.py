"""NumPy helpers for the per-image computations that run inside Spark tasks."""
