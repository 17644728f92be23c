"""Readers and writers: Parquet and text sources, result sinks, versioned tables and the shared working directory."""
