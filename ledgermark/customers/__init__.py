"""Customer analytics over the ``orders``, ``lineitem`` and ``part`` tables, where orders carry a customer key.

``queries`` binds each analysis to its input tables; ``sql/`` contains the equivalent DuckDB SQL.
"""
