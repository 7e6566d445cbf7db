"""Readers and writers: sales CSV exports, Parquet layers (flat and
partitioned), KPI CSV exports and the committed event log."""
