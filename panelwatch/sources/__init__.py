"""Readers and writers: Parquet tables, weekly CSV files, archives, stored pages, SQLite files and reports."""
