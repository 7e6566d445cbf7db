"""Landed lines become distinct events or quarantined lines, none is lost."""

import os

from kassa.operators.drops import EVENT_CLEAN_SQL, is_blank
from kassa.plans.event_clean import clean_events
from kassa.plans.inputs import event_drops
from kassa.schemas import EVENT_DROP
from tests.oracle import assert_same, data_dir

GOOD = '{"user_id": 1, "product": null, "price": -2, "city": "Oslo", "timestamp": "2026-03-01T00:00:01"}'
# Made-up lines, each with what should become of it.
LINES = [
    (GOOD, None),
    (GOOD.replace("T00", " 00"), None),  # the same time, written differently
    (GOOD.replace("Oslo", "oslo"), None),
    ("", "blank"),
    (GOOD[:-5], "unreadable"),
    (GOOD.replace("1,", '"anon",', 1), "no_user"),
    (GOOD.replace("-2", '"n/a"'), "no_price"),
    (GOOD.replace("2026-03-01", "2026-02-30"), "no_time"),
]


def test_every_line_is_accounted_for(spark, scratch):
    rows = [(f, None, n, body) for f in ("f1", "f2") for n, (body, _) in enumerate(LINES, 1)]
    found = clean_events(spark, spark.createDataFrame(rows, EVENT_DROP), scratch).collect()
    assert sorted((r.user_id, r.product, r.price, r.city, r.copies) for r in found) == [(1, None, -2.0, "Oslo", 4), (1, None, -2.0, "oslo", 2)]
    kept_back = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    want = sorted((f, n, body, why) for f in ("f1", "f2") for n, (body, why) in enumerate(LINES, 1) if why not in (None, "blank"))
    assert sorted(map(tuple, kept_back)) == want


def test_landed_lines(spark, scratch):
    drops = event_drops(spark, data_dir("odd"))
    found = clean_events(spark, drops, scratch)
    assert_same(found, EVENT_CLEAN_SQL, data_dir("odd"))
    copies = found.selectExpr("coalesce(sum(copies), 0)").first()[0]
    assert copies + spark.read.parquet(f"{scratch}/quarantine").count() == drops.where(~is_blank(drops.body)).count()
