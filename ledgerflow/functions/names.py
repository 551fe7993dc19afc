"""Column expressions for normalizing and matching manually entered party names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

WHITESPACE = " \t\n\r\N{NO-BREAK SPACE}"


def normalize_name(name: Column) -> Column:
    """Lowercase the name, then collapse and trim whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(name), f"[{WHITESPACE}]+", " "))


def has_text(name: Column) -> Column:
    """Check whether the normalized name would be non-empty, without the cost of computing it."""
    return name.rlike(f"[^{WHITESPACE}]")
