"""Reusable table operators built from Spark's own DataFrame operations."""
