"""Gridtide: Spark jobs for hourly mobile-network activity on a grid of map cells."""

__version__ = "0.1.0"
