"""Structured Streaming jobs. Each is checkpointed and returns its running query."""
