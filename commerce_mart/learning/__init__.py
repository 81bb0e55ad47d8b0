"""Models trained on historical marketplace data."""
