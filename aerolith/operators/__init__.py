"""Relational operators: filters, joins, aggregates and windows over DataFrames."""
