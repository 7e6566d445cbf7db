"""Queries over a folder of tables: each function takes the session and the
folder holding ``transactions_raw``, ``event_log`` and ``event_drops`` (one
Parquet table each) and returns a DataFrame."""
