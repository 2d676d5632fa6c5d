"""Incremental and Structured Streaming variants of the batch jobs."""
