"""Tamis: Spark jobs that turn messy workbooks, CSV files and web pages into clean, audited tables."""

__version__ = "0.1.0"
