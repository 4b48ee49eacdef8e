"""Readers for tables, CSV, XLSX and HTML, and writers for publishing job outputs."""
