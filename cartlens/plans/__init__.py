"""The named reports and jobs.

Modules hold pure DataFrame functions grouped by subject; ``jobs`` wraps each
report as a job of (SparkSession, input folder) that loads the tables itself.
Next to each report lives a DuckDB SQL text stating the same result, used by
the tests as an independent check.
"""
