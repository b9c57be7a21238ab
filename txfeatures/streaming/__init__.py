"""Structured Streaming jobs. Each can be stopped and restarted from its own checkpoint."""
