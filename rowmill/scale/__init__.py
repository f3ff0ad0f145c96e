"""Utilities for distributing work evenly on very large tables with skewed keys."""
