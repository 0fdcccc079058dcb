"""Readers for Parquet tables, SQL dumps and CSV exports."""
