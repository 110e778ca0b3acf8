"""Text corpus preparation for language model training: extract, identify, deduplicate, scrub, mix and pack.

Operators take and return DataFrames. ``jobs`` applies each operator to a directory of Parquet tables.
Nothing else in the library depends on this package.
"""
