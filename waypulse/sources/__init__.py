"""Data sources and sinks: Parquet tables, topics, log files, databases and providers."""
