"""Reusable query patterns for skewed data, where one key can account for a large share of all rows."""
