"""Batch jobs that read feeds and stored tables and commit their writes atomically."""
