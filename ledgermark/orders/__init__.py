"""Order analytics.

All analyses compare strings exactly, treat null as a separate group and include negative amounts (refunds).
``queries`` binds each analysis to its source table; ``sql/`` has DuckDB equivalents of the non-approximate ones.
"""
