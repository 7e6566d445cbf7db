"""Retail sales and purchase-event analytics on Spark.

Batch: raw sales lines are typed, cleaned and published as layered Parquet
and CSV tables.  Stream: landed JSON purchase events are ingested into a
checkpointed Parquet log, over which live KPIs, rankings, a dense revenue
trend and a newest-events feed are kept up to date.

Every operator is a ``DataFrame -> DataFrame`` function; the caller
supplies the session and every path.
"""

__all__ = ["schemas"]
