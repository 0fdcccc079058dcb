"""Estimates and models built on the fact table and registry data."""
