"""Readers for order files and tables, and writers for results."""
