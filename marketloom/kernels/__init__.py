"""Helpers that run inside tasks on a bounded block of rows, where Spark has no built-in."""
