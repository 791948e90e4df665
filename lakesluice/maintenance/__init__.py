"""Batch jobs that repair, rewrite and validate landed datasets."""
