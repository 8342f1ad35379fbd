"""Analyses of exam records.

In all analyses, strings are compared exactly, nulls form their own group, and duplicate rows are separate students.
``queries`` runs each analysis on its stored table; ``sql/`` contains equivalent DuckDB queries for the exact ones.
"""
