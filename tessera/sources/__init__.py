"""Readers and writers: Parquet tables, CSV exports, text files, message folders."""
