"""Reusable DataFrame operators: cleansing, windows and keys, quality checks, ranking, profiling."""
