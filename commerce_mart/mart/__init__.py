"""Transformations that build fact and dimension tables from raw marketplace data."""
