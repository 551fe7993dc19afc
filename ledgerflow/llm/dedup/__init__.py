"""Document-level and passage-level deduplication."""
