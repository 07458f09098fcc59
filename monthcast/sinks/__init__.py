"""Forecast sinks: versioned Parquet directories, relational tables and text exports."""
