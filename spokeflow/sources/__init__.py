"""Readers that parse raw feed polls, zip archives and CSV files into typed DataFrames."""
