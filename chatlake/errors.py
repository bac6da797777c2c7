"""Errors caused by bad data, which a scheduler should not retry."""


class DataQualityError(ValueError):
    """Raised when a data quality check fails. Output written before the check is left in place for inspection."""
