"""Spark jobs that build a conversation data lake from customer-courier chat messages and orders."""

__version__ = "0.1.0"
