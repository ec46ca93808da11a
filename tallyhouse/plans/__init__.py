"""Batch jobs that read stored tables, apply operators and store the results."""
