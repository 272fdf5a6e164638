"""Readers that turn files, catalog tables and databases into DataFrames."""
