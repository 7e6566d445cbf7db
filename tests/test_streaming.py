"""Streaming jobs: exactly-once ingest, and live metrics equal to their
batch counterparts however the input is split into micro-batches."""

import math
import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kassa.operators import drops, events
from kassa.schemas import EVENT, EVENT_DROP
from kassa.sources.event_log import read_event_log
from kassa.streaming import daily, ingest, live, metrics, watermark
from kassa.streaming.publish import VersionPruner, latest_version, read_latest, write_version
from tests.oracle import assert_same, data_dir


def _write_lines(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


# Made-up landed event lines, including broken and blank ones.
FILES = {
    "f1.json": ['{"user_id": 1, "product": "Lamp", "price": 10, "city": "Oslo", "timestamp": "2026-03-01 00:00:01"}',
                "", '{"user_'],
    "f2.json": ['{"timestamp": "2026-03-01 00:00:15", "city": "Bergen", "price": 2.5, "product": "Mug", "user_id": 2}'],
    "f3.json": ['{"user_id": "anon", "product": "Mug", "price": "n/a", "city": "Oslo", "timestamp": "junk"}',
                '{"user_id": 1, "product": "Lamp", "price": 10, "city": "Oslo", "timestamp": "2026-03-01 00:00:01"}'],
}


def test_ingest_exactly_once_across_restarts(spark, scratch):
    landing, log_dir, ckpt = (os.path.join(scratch, d) for d in ("landing", "log", "ckpt"))
    os.makedirs(landing)
    _write_lines(landing, "f1.json", FILES["f1.json"], 1_000_000)
    _write_lines(landing, "f2.json", FILES["f2.json"], 1_000_010)
    q = ingest.ingest_events(spark, landing, log_dir, ckpt, max_files=1, trigger=None)
    q.awaitTermination()
    assert read_event_log(spark, log_dir).count() == 3
    assert q.lastProgress["batchId"] == 1  # one file per micro-batch
    _write_lines(landing, "f3.json", FILES["f3.json"], 1_000_020)
    for _ in range(2):
        q = ingest.ingest_events(spark, landing, log_dir, ckpt, max_files=1, trigger=None)
        q.awaitTermination()
    log = read_event_log(spark, log_dir)
    assert log.count() == 5
    rows = [(f, i + 1, b) for f, lines in FILES.items() for i, b in enumerate(lines)]
    table = spark.createDataFrame([(f, None, n, b) for f, n, b in rows], EVENT_DROP)
    expected = sorted(map(tuple, drops.parse_event_lines(table).drop("file_name", "line_no").collect()), key=str)
    assert sorted(map(tuple, log.collect()), key=str) == expected


EVENT_ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.sampled_from(["Lamp", "Mug", " Mug", None]),
        st.sampled_from([1.0, 2.5, -3.0, 0.0, float("nan"), None]),
        st.sampled_from(["Oslo", "OSLO", "Tromsø", None]),
        st.sampled_from(["2026-02-01 00:00:01", "2026-02-01 00:00:19", "2026-02-01T00:01:00", "2026-01-31 23:59:59",
                         "junk", None]),
    ),
    min_size=1,
    max_size=30,
)


def _stage(spark, rows, folder, parts):
    chunks = [rows[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        if chunk:
            spark.createDataFrame(chunk, EVENT).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"p{i}"))
    return spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def _same(a, b):
    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v
                     for v in r)

    return [norm(r) for r in a] == [norm(r) for r in b]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENT_ROWS, parts=st.integers(min_value=1, max_value=3))
def test_stream_metrics_equal_batch(spark, scratch, rows, parts):
    import tempfile

    folder = tempfile.mkdtemp(dir=scratch)
    batch = spark.createDataFrame(rows, EVENT)
    stream = _stage(spark, rows, os.path.join(folder, "in"), parts)
    out = {k: os.path.join(folder, k) for k in ("kpis", "city", "product", "trend", "latest", "live")}
    ckpt = {k: os.path.join(folder, "ckpt-" + k) for k in out}
    queries = [
        metrics.running_kpis(stream, out["kpis"], ckpt["kpis"], trigger=None),
        metrics.running_revenue_by(stream, "city", out["city"], ckpt["city"], trigger=None),
        metrics.running_revenue_by(stream, "product", out["product"], ckpt["product"], trigger=None),
        metrics.running_trend(stream, out["trend"], ckpt["trend"], trigger=None),
        metrics.running_latest(stream, out["latest"], ckpt["latest"], trigger=None),
        live.run_live_metrics(stream, out["live"], ckpt["live"], trigger=None),
    ]
    for q in queries:
        q.awaitTermination()
    assert _same(metrics.read_kpis(spark, out["kpis"]).collect(), events.event_kpis(batch).collect())
    assert _same(metrics.read_ranking(spark, out["city"], "city").collect(), events.revenue_by(batch, "city").collect())
    assert _same(
        metrics.read_ranking(spark, out["product"], "product").collect(), events.revenue_by(batch, "product").collect()
    )
    assert _same(metrics.read_trend(spark, out["trend"]).collect(), events.revenue_trend(batch).collect())
    assert _same(metrics.read_latest_events(spark, out["latest"]).collect(), events.latest_events(batch).collect())
    panels = live.read_panels(spark, out["live"])
    assert _same(panels["kpis"].collect(), events.event_kpis(batch).collect())
    assert _same(panels["revenue_by_city"].collect(), events.revenue_by(batch, "city").collect())
    assert _same(panels["revenue_trend"].collect(), events.revenue_trend(batch).collect())
    assert _same(panels["latest_events"].collect(), events.latest_events(batch).collect())


def test_latest_replay_leaves_result_unchanged(spark, scratch):
    root = os.path.join(scratch, "latest")
    first = spark.createDataFrame([(1, "a", 1.0, "x", "2026-02-01 00:00:01")], EVENT)
    second = spark.createDataFrame([(2, "b", 2.0, "y", "2026-02-01 00:00:02")], EVENT)
    empty = spark.createDataFrame([], metrics.TIMED_EVENT)
    write_version(metrics.merge_latest(empty, first, 1), root, 0)
    for _ in range(2):  # the second pass replays batch 1
        assert latest_version(spark, root, before=1) == 0
        previous = spark.read.parquet(os.path.join(root, "v=0"))
        write_version(metrics.merge_latest(previous, second, 1), root, 1)
        assert [r.user_id for r in read_latest(spark, root, metrics.TIMED_EVENT).collect()] == [2]


def test_watermark_drops_events_that_arrive_too_late(spark, scratch):
    src = os.path.join(scratch, "src")
    batches = [
        [(1, "a", 1.0, "c", "2026-02-01 00:00:01")],
        [(1, "a", 2.0, "c", "2026-02-01 03:00:00")],
        [(1, "a", 8.0, "c", "2026-02-01 06:00:00")],
        # Five hours behind the watermark, after its bucket was emitted.
        [(1, "a", 4.0, "c", "2026-02-01 00:00:02")],
    ]
    arrived = datetime(2026, 2, 1, 6, 0, 1, tzinfo=timezone.utc).timestamp()
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        path = os.path.join(src, f"b{i}")
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (arrived + i, arrived + i))
    stream = spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    out = os.path.join(scratch, "final")
    q = watermark.run_watermarked_trend(stream, out, os.path.join(scratch, "ckpt"), delay="1 hour", trigger=None)
    q.awaitTermination()
    final = {r.bucket_start.isoformat(): r.revenue for r in spark.read.parquet(out).collect()}
    assert final == {"2026-02-01T00:00:00": 1.0, "2026-02-01T03:00:00": 2.0}


@pytest.mark.parametrize("batches", [4, 8, 40])
def test_a_fast_clock_does_not_make_other_events_late(spark, scratch, batches):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "final")
    os.makedirs(src)
    start = datetime(2026, 2, 1, tzinfo=timezone.utc)
    for i in range(40):
        times = [start + timedelta(hours=i)] + [start + timedelta(days=10)] * (i == 1)
        rows = [(1, "a", 1.0, "c", f"{t:%Y-%m-%d %H:%M:%S}") for t in times]
        path = os.path.join(src, f"{i:02}.parquet")
        pd.DataFrame(rows, columns=["user_id", "product", "price", "city", "timestamp"]).astype({"user_id": "int32"}).to_parquet(path)
        os.utime(path, (times[0].timestamp() + 5,) * 2)
    stream = spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 40 // batches).parquet(src)
    watermark.run_watermarked_trend(stream, out, os.path.join(scratch, "ckpt"), trigger=None).awaitTermination()
    final = {r.bucket_start: r.revenue for r in watermark.read_final_trend(spark, out).where("revenue > 0").collect()}
    # The last two hours are not final yet.
    hours = [timedelta(hours=i) for i in range(38)] + [timedelta(days=10)]
    assert final == {start.replace(tzinfo=None) + h: 1.0 for h in hours}


@pytest.mark.parametrize("cap", [1, 2])
def test_files_per_trigger_cap(spark, scratch, cap):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, (name, lines) in enumerate(FILES.items()):
        _write_lines(landing, name, lines, 1_000_000 + i)
    q = ingest.ingest_events(spark, landing, os.path.join(scratch, "log"), os.path.join(scratch, "ckpt"), cap, None)
    q.awaitTermination()
    assert q.lastProgress["batchId"] == (3 + cap - 1) // cap - 1


def test_many_small_files_go_into_few_log_files(spark, scratch):
    landing, log = os.path.join(scratch, "landing"), os.path.join(scratch, "log")
    os.makedirs(landing)
    for i in range(300):
        _write_lines(landing, f"f{i}.json", FILES["f2.json"], 1_000_000 + i)
    ingest.ingest_events(spark, landing, log, os.path.join(scratch, "ckpt"), 300, None).awaitTermination()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len([name for name in os.listdir(log) if name.endswith(".parquet")]) <= tasks
    assert int(spark.conf.get(ingest.LISTING_TASKS)) <= tasks
    assert read_event_log(spark, log).count() == 300


def test_small_files_give_the_same_events(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    line = b'{"user_id": %d, "product": "a", "price": 1.5, "city": "\xc3\xa9", "timestamp": "2026-03-01 00:00:01"}'
    # Made up: a byte order mark, all line breaks, blank and broken lines, bytes that are no UTF-8.
    bodies = [b"\xef\xbb\xbf" + line % 1 + b"\r\n\r\n" + line % 2 + b"\r" + line % 3, b"", b"\n", b"\n\n{\n" + line % 4 + b"\n\n", line.replace(b"\xa9", b"") % 5]
    for i, body in enumerate(bodies):
        with open(os.path.join(landing, f"f{i}.json"), "wb") as file:
            file.write(body)
    found = []
    for small in (False, True):
        log = os.path.join(scratch, f"log{small}")
        query = ingest.ingest_events(spark, landing, log, os.path.join(scratch, f"ckpt{small}"), 10, None, small_files=small)
        query.awaitTermination()
        lines = sum(p.observedMetrics[ingest.INTAKE]["lines"] for p in query.recentProgress)
        found.append((lines, sorted(map(repr, read_event_log(spark, log).collect()))))
    assert found[0] == found[1] and len(found[0][1]) == 6


def test_small_files_are_split_without_patterns(spark, scratch):
    stream = ingest.read_event_stream(spark, os.path.join(scratch, "landing"), small_files=True)
    assert "regexp_replace" not in stream._jdf.queryExecution().analyzed().toString()


def test_restarts_share_one_stream(spark, scratch):
    landing, log, checkpoint = (os.path.join(scratch, name) for name in ("landing", "log", "ckpt"))
    stream = ingest.read_event_stream(spark, landing, 10, small_files=True)
    for i, want in enumerate([1, 2, 2]):
        if i < 2:
            _write_lines(landing, f"f{i}.json", FILES["f2.json"], 1_000_000 + i)
        ingest.ingest_events(spark, landing, log, checkpoint, trigger=None, stream=stream).awaitTermination()
        assert read_event_log(spark, log).count() == want


def test_a_line_is_read_once_for_all_fields(spark):
    plan = drops.parse_lines(spark.createDataFrame([("{}",)], "body string"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(user_id") == 1


def test_a_backlog_is_listed_once_for_many_batches(spark, scratch):
    stream = ingest.read_event_stream(spark, os.path.join(scratch, "landing"), max_files=50_000)
    source = stream._jdf.queryExecution().analyzed().collectLeaves().head().dataSource()
    assert int(source.options().get("maxCachedFiles").get()) >= 8 * 50_000


def test_replaced_versions_go_by_age(spark, scratch):
    out, now = os.path.join(scratch, "out"), [0.0]
    pruner = VersionPruner(spark, keep_seconds=10, clock=lambda: now[0])
    write_version(spark.range(1), out, 0)  # left by an earlier run
    kept = []
    for version, seconds in enumerate([0, 5, 9, 16, 100], 1):
        now[0] = seconds
        write_version(spark.range(version), out, version)
        pruner.wrote(out, version)
        folders = sorted(d for d in os.listdir(out) if d.startswith("v="))
        assert folders == sorted(d.replace("version", "v") for d in os.listdir(os.path.join(out, "_versions")))
        kept.append([int(d[2:]) for d in folders])
    # Version 1 was replaced at 5 s. The newest two stay, however old.
    assert kept == [[0, 1], [0, 1, 2], [0, 1, 2, 3], [0, 2, 3, 4], [0, 4, 5]]


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("keep_seconds", [0, 600])
def test_a_batch_rewrites_only_its_days(spark, scratch, keep_seconds):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    batches = [
        [(1, "a", 1.0, "Oslo", "2026-02-01 00:00:01"), (1, "a", 2.0, "Oslo", "2026-02-02 00:00:01"), (1, "a", 4.0, None, "junk")],
        [(1, "a", 8.0, "Bergen", "2026-02-02 10:00:00")],
        [(2, "a", 16.0, "Oslo", "2026-02-03 00:00:00"), (1, "a", 32.0, "Oslo", None)],
        [(2, "a", None, "Oslo", "2026-02-02 00:00:01")],
    ]
    first = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        stream = spark.readStream.schema(EVENT).parquet(os.path.join(src, "*"))
        daily.run_daily_report(stream, out, ckpt, trigger=None, keep_seconds=keep_seconds).awaitTermination()
        untouched = {f: at for f, at in _files(out).items() if "event_date=2026-02-01" in f}
        first = first or untouched
        assert untouched == first and len(first) == 1
        if i == 1:
            slow_reader = daily.read_daily_report(spark, out)
    found = {str(r.event_date): tuple(r)[1:] for r in daily.read_daily_report(spark, out).collect()}
    assert found == {
        "2026-02-01": (1, 1.0, 1.0, 1),
        "2026-02-02": (3, 10.0, 5.0, 2),
        "2026-02-03": (1, 16.0, 16.0, 1),
        "None": (2, 36.0, 18.0, 1),
    }
    # Each run above is a process of its own to the pruner, so nothing was removed.
    assert sum(r.total_transactions for r in slow_reader.collect()) == 4


def test_replaced_days_are_removed_with_their_version(spark, scratch):
    rows = [(1, "a", 1.0, "Oslo", f"2026-02-0{1 + (i > 0)} 00:00:{i:02d}") for i in range(6)]
    stream = _stage(spark, rows, os.path.join(scratch, "in"), 6)
    out = os.path.join(scratch, "out")
    daily.run_daily_report(stream, out, os.path.join(scratch, "ckpt"), trigger=None, keep_seconds=0).awaitTermination()
    # The first day was written once and is still in use, the second one five times.
    held = sorted(f[len(out) + 1 :].rsplit("/", 1)[0] for f in _files(out) if "_versions" not in f)
    assert len(held) == 3 and len({h.split("/")[1] for h in held}) == 2
    assert sum(r.total_transactions for r in daily.read_daily_report(spark, out).collect()) == 6


def test_daily_report_over_the_log(spark, scratch):
    log = os.path.join(data_dir("odd"), "event_log.parquet")
    stream = spark.readStream.schema(EVENT).option("pathGlobFilter", "event_log.parquet").parquet(os.path.dirname(log))
    daily.run_daily_report(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), trigger=None).awaitTermination()
    assert_same(daily.read_daily_report(spark, os.path.join(scratch, "out")), daily.DAILY_REPORT_SQL, data_dir("odd"))


def test_metrics_resume_from_checkpoint(spark, scratch):
    first = [(1, "Lamp", 1.0, "Oslo", "2026-02-01 00:00:01"), (2, "Mug", 2.0, "Bergen", "2026-02-01 00:00:12")]
    later = [(3, "Lamp", 4.0, "Oslo", "2026-02-01 00:00:05")]  # late: revises the first bucket
    src = os.path.join(scratch, "in")
    spark.createDataFrame(first, EVENT).coalesce(1).write.parquet(os.path.join(src, "a"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    lout, lckpt = os.path.join(scratch, "lout"), os.path.join(scratch, "lckpt")

    def run():
        stream = spark.readStream.schema(EVENT).parquet(os.path.join(src, "*"))
        for q in (metrics.running_trend(stream, out, ckpt, trigger=None),
                  metrics.running_latest(stream, lout, lckpt, trigger=None, n=2)):
            q.awaitTermination()

    run()
    spark.createDataFrame(later, EVENT).coalesce(1).write.parquet(os.path.join(src, "b"))
    run()
    run()  # nothing new: nothing changes
    everything = spark.createDataFrame(first + later, EVENT)
    assert _same(metrics.read_trend(spark, out).collect(), events.revenue_trend(everything).collect())
    assert _same(metrics.read_latest_events(spark, lout).collect(), events.latest_events(everything, 2).collect())


def test_nothing_published_yet(spark, scratch):
    root = os.path.join(scratch, "none")
    assert tuple(metrics.read_kpis(spark, root).first()) == (0, 0.0, None, 0)
    assert metrics.read_trend(spark, root).count() == 0
    assert metrics.read_latest_events(spark, root).count() == 0
    assert metrics.read_ranking(spark, root, "city").count() == 0


def test_ingest_starts_before_anything_has_landed(spark, tmp_path):
    landing, log, checkpoint = (str(tmp_path / name) for name in ("new/landing", "log", "checkpoint"))
    ingest.ingest_events(spark, landing, log, checkpoint, trigger=None).awaitTermination()
    # An event made up for this test.
    (tmp_path / "new/landing/first.json").write_text('{"product": "a", "price": 1.5, "city": "b"}\n')
    ingest.ingest_events(spark, landing, log, checkpoint, trigger=None).awaitTermination()
    assert [r.product for r in read_event_log(spark, log).collect()] == ["a"]
