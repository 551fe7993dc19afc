"""Spark jobs for a bank's back-office reporting and table maintenance."""

__version__ = "0.1.0"
