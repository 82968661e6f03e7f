"""Readers and writers for Parquet tables, TSV files, adjacency list files and reports."""
