"""Readers and writers: CSV files, the Parquet lake, topics, nanosecond Parquet."""
