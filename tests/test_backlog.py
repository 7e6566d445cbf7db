"""The intake's schedule against a simulation of it, trigger by trigger."""

import datetime as dt
import math
import random

import pytest

from kassa.operators.backlog import INGEST_BACKLOG_SQL, ingest_backlog
from kassa.plans.inputs import event_drops
from kassa.schemas import EVENT_DROP
from tests.oracle import assert_same, data_dir

START = dt.datetime(2026, 3, 1)


def simulated(files, cap, every):
    waiting = sorted((at, name, events) for name, (at, events) in files.items())
    out, at = [], START
    while waiting:
        ready = [f for f in waiting if f[0] <= at]
        if ready:
            read = ready[:cap]
            out.append((at, len(read), sum(f[2] for f in read), (at - read[0][0]).total_seconds(), len(ready) - len(read)))
            waiting = waiting[len(read) :]
        at += dt.timedelta(seconds=every)
    return out


@pytest.mark.parametrize("cap, every", [(1, 5), (3, 5), (2, 7)])
def test_same_as_simulating(spark, cap, every):
    rng = random.Random(cap)
    files, rows = {}, []
    for i in range(120):
        at = START + dt.timedelta(microseconds=rng.choice([0, 5_000_000, 30_000_001, rng.randrange(900 * 10**6)]) + (i > 60) * 10**9)
        bodies = rng.choices(["{}", "", " \t", "x"], k=rng.randint(1, 4))
        files[f"f{i:03}"] = (at, sum(b.strip() != "" for b in bodies))
        rows += [(f"f{i:03}", at, n, b) for n, b in enumerate(bodies, 1)]
    start = math.ceil(START.replace(tzinfo=dt.timezone.utc).timestamp() / every) * every
    shift = dt.timedelta(seconds=start - START.replace(tzinfo=dt.timezone.utc).timestamp())
    files = {name: (at + shift, events) for name, (at, events) in files.items()}
    drops = spark.createDataFrame([(name, at + shift, n, b) for name, at, n, b in rows], EVENT_DROP).repartition(5)
    want = [(at + shift, *rest) for at, *rest in simulated({n: (at - shift, e) for n, (at, e) in files.items()}, cap, every)]
    got = sorted(tuple(r) for r in ingest_backlog(drops, cap, every).collect())
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])


def test_landed_files(spark):
    folder = data_dir("odd")
    assert_same(ingest_backlog(event_drops(spark, folder)), INGEST_BACKLOG_SQL, folder)
    assert ingest_backlog(event_drops(spark, folder).limit(0)).count() == 0
