"""Batch jobs that write their results to a store: loads, merges, refreshes and end-to-end analyses.

Each job publishes its outputs atomically, so it can be safely interrupted and restarted at any time.
``queries`` runs the jobs on the stored tables; ``sql/`` contains the equivalent DuckDB queries.
"""
