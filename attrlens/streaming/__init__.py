"""Structured Streaming jobs. Each stores its checkpoint and results in a workspace and can be stopped at any time."""
