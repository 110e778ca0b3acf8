"""Reporting, data quality and table update operators for DataFrames and lake tables."""
