"""Operational reports on streams and landed data."""
