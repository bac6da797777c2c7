"""Skew-resistant joins, running aggregates and ranks."""
