"""Structured Streaming: ingest of landed JSON event files into the Parquet
event log, and live metrics kept up to date over the log."""
