"""Readers and writers: raw Parquet tables, CSV uploads, league JSON and job output."""
