"""Session settings these jobs are designed for.

The jobs rely on adaptive execution: it sizes shuffle partitions from the
data actually shuffled, splits skewed partitions of joins and rebalanced
writes, and turns a join into a broadcast only after measuring the smaller
side at run time.  Pass these to the session builder, or set them on the
cluster.
"""

from __future__ import annotations

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Target size of a shuffle partition after coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Event times are zone-free; keep every timestamp rendering in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming aggregations keep a few rows per key; their shuffle width is
    # fixed by the first checkpoint, so it should fit the cluster from the start.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# For file systems with cheap metadata calls (HDFS, local disks).  The
# event-file source hands every micro-batch its list of new files; above
# this many paths Spark starts a distributed listing job per batch, which
# costs seconds for a landing folder of many small files.  On object stores,
# where each status call is a remote request, keep Spark's default.
CHEAP_LISTING = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000000",
}


def apply(builder, cheap_listing: bool = False):
    """Return ``builder`` with the recommended settings."""
    settings = dict(RECOMMENDED)
    if cheap_listing:
        settings.update(CHEAP_LISTING)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
