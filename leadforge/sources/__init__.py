"""Readers for landed pages, catalogs, CSV files and tables, and the table sinks."""
