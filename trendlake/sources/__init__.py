"""Readers for landing tables, raw files and catalog tables."""
