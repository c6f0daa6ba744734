"""Predefined queries over a data directory. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""
