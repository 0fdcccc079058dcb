"""Extract conformed records from four national sources with different schemas."""
