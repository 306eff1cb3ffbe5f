"""Reusable column expressions and distributed ranking."""
