"""Publishing the result of every micro-batch as a new version.

A streaming metric is published by ``foreachBatch``: batch ``n`` writes its
whole result to ``<root>/v=<n>`` (replacing a partial write of an earlier
attempt at the same batch) and then records ``n`` under ``<root>/_versions``.
Readers take the highest recorded version, so they only ever see complete
results, and replaying a batch after a failure rewrites the same version
with the same content.

A result can also consist of named parts. A version then writes only the parts
that changed; its record names, for every part, the version that holds it.

Old versions are removed by age, so that a slow reader can finish.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP_SECONDS = 600.0  # how long readers of a replaced version may take

_RECORD = "recorded long, part string, held_by long"


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def write_panel(df: DataFrame, root: str, version: int) -> None:
    """Write one complete version of a result, not yet visible to readers."""
    df.write.mode("overwrite").parquet(version_path(root, version))


def record_path(root: str, version: int) -> str:
    return f"{root}/_versions/version={version}"


def record_version(spark: SparkSession, root: str, version: int, parts: Mapping[str, int] | None = None) -> None:
    """Make ``version`` the newest one readers see under ``root``.

    ``parts`` maps the name of each part to the version that holds it. Each
    record is one file in a folder of its own: it appears at once, and old
    records can be removed with their versions.
    """
    rows = spark.range(1).select(F.lit(version).cast("long").alias("recorded"))
    if parts is not None:
        named = spark.createDataFrame([(version, None, None), *((version, *part) for part in parts.items())], _RECORD)
        rows = named.coalesce(1)
    rows.write.mode("overwrite").parquet(record_path(root, version))


def version_parts(spark: SparkSession, root: str, version: int | None) -> dict[str, int]:
    """The parts of a recorded version, and the versions that hold them."""
    if version is None:
        return {}
    rows = spark.read.schema(_RECORD).parquet(record_path(root, version)).where("part is not null")
    return {row["part"]: row["held_by"] for row in rows.collect()}


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write one complete version, then record it."""
    write_panel(df, root, version)
    record_version(df.sparkSession, root, version)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest recorded version (below ``before`` if given), or None."""
    try:
        versions = spark.read.schema("recorded long, version long").parquet(f"{root}/_versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, root: str, version: int | None, schema: T.StructType | str) -> DataFrame:
    """One published version; an empty table with ``schema`` for None."""
    if version is None:
        empty = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        return spark.createDataFrame([], empty)
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The newest complete result published under ``root``."""
    return read_version(spark, root, latest_version(spark, root), schema)


class VersionPruner:
    """Removes versions that this process published, once they have been
    replaced for ``keep_seconds``. The newest two always stay: the current one,
    and the one that a repeated batch would start from. Nothing that this
    process did not write itself is ever touched."""

    def __init__(self, spark: SparkSession, keep_seconds: float = KEEP_SECONDS, clock: Callable[[], float] = time.monotonic):
        self._spark = spark
        self._keep = keep_seconds
        self._clock = clock
        self._ours: dict[str, set[int]] = {}
        # Versions not removed yet, oldest first: number, folders, when it was replaced.
        self._kept: dict[str, list[tuple[int, list[str], float]]] = {}

    def wrote(self, root: str, version: int, panels: Iterable[str] = ("",), unused: Iterable[tuple[str, int]] = ()) -> None:
        """Note a version and remove what has expired under ``root``.

        ``panels`` are the sub-folders of ``root`` in which this version has a
        folder to itself. ``unused`` are the folders of parts that it replaced,
        each with the version that wrote it; the version before still needs them.
        """
        ours, kept = self._ours.setdefault(root, set()), self._kept.setdefault(root, [])
        if version in ours:
            return
        now = self._clock()
        if kept:
            last, folders, _ = kept[-1]
            kept[-1] = (last, folders + [path for path, held_by in unused if held_by in ours], now)
        ours.add(version)
        kept.append((version, [version_path(f"{root}/{p}" if p else root, version) for p in panels], now))
        while len(kept) > 2 and now - kept[0][2] >= self._keep:
            old, folders, _ = kept.pop(0)
            for path in [record_path(root, old), *folders]:
                self._delete(path)

    def _delete(self, path: str) -> None:
        jvm = self._spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)
