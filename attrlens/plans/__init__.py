"""Batch jobs that compose operators and persist their results. Each is safe to rerun after an interruption."""
