"""Subnational analyses that apply the national methods to the typed source tables."""
