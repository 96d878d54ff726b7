"""Readers and writers: Parquet tables, raw log text, dictionaries, JDBC and text sinks."""
