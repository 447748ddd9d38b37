"""Structured Streaming jobs. Each transform also accepts a batch DataFrame,
so the same code runs over a live stream and over a stored table."""
