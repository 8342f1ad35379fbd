"""Structured Streaming jobs that incrementally update stored results.

Corrections and duplicates may arrive weeks late and must still be processed, so there are no watermarks.
Job state is stored in tables alongside the results rather than in executor memory, and both are committed
atomically after each micro-batch. ``queries`` runs the jobs on the stored tables; ``sql/`` contains
equivalent DuckDB queries for their final results.
"""
