"""Incremental reports fed by a stream of order lines.

Order lines arrive as Parquet files in a landing folder and are read with
Structured Streaming; the query's checkpoint records which files each
micro-batch took, so a restarted query resumes where it stopped.
"""
