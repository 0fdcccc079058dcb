"""Atomic publishing of Parquet tables, so readers never see a partial load."""
