"""Structured Streaming jobs. Each can run indefinitely, or drain a backlog and stop."""
