"""Structured Streaming jobs. Each ``start_*`` function returns a running, restartable query."""
