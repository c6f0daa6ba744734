"""Readers and writers: input tables, CSV price folders, Parquet stores and scratch tables."""
