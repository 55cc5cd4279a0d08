"""Spark jobs that turn bank alert mail and web forms into a categorised ledger."""

__version__ = "0.1.0"
