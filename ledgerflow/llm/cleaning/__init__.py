"""Text extraction, filtering and de-identification."""
