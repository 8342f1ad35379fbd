"""Reports, audits and models for order ledgers and exam records, built on PySpark."""

__version__ = "0.1.0"
