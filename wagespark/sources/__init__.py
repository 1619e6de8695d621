"""Readers for survey tables and uploaded CSV files."""
