"""Inputs: typed Parquet tables, raw dump lines, and their validation and loading."""
