"""Readers for Parquet tables, corpus folder trees, line text, matrix text, CSV points and trip files."""
