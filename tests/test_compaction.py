"""The compacted log holds every event once, in fewer files, at every moment."""

import os
from collections import Counter

from kassa.schemas import EVENT
from kassa.sources.event_log import read_event_log
from kassa.streaming.compaction import compact_log, read_compacted_log
from kassa.streaming.ingest import start_sink

ROWS = [
    (1, "a", 1.0, "Oslo", "2026-02-01 00:00:01"),
    (1, "a", 1.0, "Oslo", "2026-02-01 00:00:01"),
    (None, None, float("nan"), "", " 2026-02-02T23:59:59.5 "),
    (2, "b", -1.0, None, "junk"),
    (3, "c", None, "x", None),
]
DATES = ["2026-02-01", "2026-02-01", "2026-02-02", None, None]


def _counted(df):
    return Counter(str(tuple(r)) for r in df.collect())


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-") and "_versions" not in d}


def _append(spark, scratch, name, rows):
    """One file per event, as an ingest of single-event files leaves them."""
    source = os.path.join(scratch, "source")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], EVENT).coalesce(1).write.parquet(os.path.join(source, f"{name}-{i}"))
    stream = spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(os.path.join(source, "*"))
    start_sink(stream, os.path.join(scratch, "log"), os.path.join(scratch, "ckpt"), trigger=None).awaitTermination()


def test_compaction_beside_the_ingest(spark, scratch):
    log, root = os.path.join(scratch, "log"), os.path.join(scratch, "compacted")
    assert compact_log(spark, log, root) is None
    assert read_compacted_log(spark, log, root).count() == 0
    _append(spark, scratch, "first", ROWS)
    want = Counter(str((*row, date)) for row, date in zip(ROWS, DATES))
    dated = read_compacted_log(spark, log, root).selectExpr("* except (event_date)", "cast(event_date as string)")
    assert _counted(dated) == want  # nothing compacted yet

    old_reader = read_compacted_log(spark, log, root)
    assert compact_log(spark, log, root) == 0
    assert len(_files(root)) - 1 < len(_files(log))
    assert compact_log(spark, log, root) == 0  # nothing new
    assert _counted(read_compacted_log(spark, log, root)) == _counted(old_reader)

    _append(spark, scratch, "second", [(9, "late", 9.0, "Oslo", "2026-02-01 12:00:00")])
    between = _counted(read_compacted_log(spark, log, root))
    assert sum(between.values()) == 6
    old_reader, written = read_compacted_log(spark, log, root), _files(root)
    assert compact_log(spark, log, root) == 1
    assert _counted(read_compacted_log(spark, log, root)) == between == _counted(old_reader)
    # Only the day of the late event was written again.
    assert {f.split("/")[-2] for f in _files(root) - written if "covered" not in f} == {"event_date=2026-02-01"}
    assert read_event_log(spark, log).count() == 6


def test_a_compaction_that_died_is_not_seen(spark, scratch):
    log, root = os.path.join(scratch, "log"), os.path.join(scratch, "compacted")
    _append(spark, scratch, "first", ROWS)
    # Made up: what a run wrote before it died, without recording it.
    spark.createDataFrame(ROWS, EVENT).write.parquet(f"{root}/v=0/event_date=2026-02-01")
    assert read_compacted_log(spark, log, root).count() == 5
    assert compact_log(spark, log, root) == 0
    assert read_compacted_log(spark, log, root).count() == 5
