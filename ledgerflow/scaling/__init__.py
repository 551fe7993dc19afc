"""Skew-resistant joins, running aggregates and graph traversals."""
