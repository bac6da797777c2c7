"""Readers for input tables, raw JSON files and directories, all with explicit schemas."""
