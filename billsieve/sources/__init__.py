"""Data sources and sinks: Parquet folders, databases, inbox folders and report files."""
