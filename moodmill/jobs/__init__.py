"""Batch jobs. Each takes paths, writes tables, and is safe to rerun after a failure."""
