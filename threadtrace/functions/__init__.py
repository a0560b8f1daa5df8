"""Reusable column expressions for row-level rules."""
