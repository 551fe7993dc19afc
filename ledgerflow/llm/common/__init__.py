"""Shared utilities for corpus operators: text columns, array helpers and packed shuffles."""
