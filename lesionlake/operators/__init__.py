"""Reusable DataFrame transformations that the jobs in `plans` and `streaming` are built from."""
