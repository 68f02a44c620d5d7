"""Readers for tables, CSV files and broker topics."""
