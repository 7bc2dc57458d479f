"""Readers for tables, daily CSV files, landing folders and GeoJSON maps."""
