"""Structured Streaming jobs that incrementally maintain the same tables as the batch jobs."""
