"""Data quality audits for errors and data loss in raw files, source tables and the warehouse."""
