"""Structured Streaming jobs that update tables as readings and run records arrive."""
