"""Plantilla: consolidate workforce data from multiple sources into one queryable table and keep it up to date."""

__version__ = "0.1.0"
