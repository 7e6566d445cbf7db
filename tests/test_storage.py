"""Readers and writers: CSV by position, Parquet layers, the event log."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kassa.operators import cleaning
from kassa.plans import jobs
from kassa.schemas import CLEAN_SALE, EVENT, SALE_RAW
from kassa.sources.event_log import read_event_log
from kassa.sources.sales_csv import export_csv, read_csv_export, read_sales_csv
from kassa.sources.tables import read_category, read_partitioned, write_table


def test_csv_binds_by_position_and_nulls_bad_cells(spark, scratch):
    # A made-up export: other header names, quoted comma and line break,
    # short and long lines, junk numbers.
    text = (
        "a,b,c,d,e,f,g\n"
        'T1,C1,"Lamp, big","Home ""&"" Garden",5.0,2,2024-01-05\n'
        'T2,C2,"two\nlines",X,abc,2.0,2024/01/05\n'
        "T3,C3,p,c, 7 , 2,2024-01-05\n"
        "T4,C4,p\n"
        "T5,C5,p,c,1,3000000000,2024-01-05,extra,cells\n"
        ",,,,,,\n"
    )
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = [tuple(r) for r in read_sales_csv(spark, path).collect()]
    assert rows == [
        ("T1", "C1", "Lamp, big", 'Home "&" Garden', 5.0, 2, "2024-01-05"),
        ("T2", "C2", "two\nlines", "X", None, None, "2024/01/05"),
        ("T3", "C3", "p", "c", 7.0, None, "2024-01-05"),
        ("T4", "C4", "p", None, None, None, None),
        ("T5", "C5", "p", "c", 1.0, None, "2024-01-05"),
        (None, None, None, None, None, None, None),
    ]
    assert cleaning.clean_typed_sales(read_sales_csv(spark, path)).count() == 1


def _clean(spark):
    rows = [
        ("T1", "C1", "p", "a/b", "1", "1", "2024-01-01"),
        ("T2", "C1", "p", "01", "2", "1", "2024-01-01"),
        ("T3", "C1", "p", None, "3", "1", "2024-01-01"),
        ("T4", "C1", "p", "Electronics ", "4", "1", "2024-01-01"),
        ("T5", "C1", "p", "Électroménager", "5", "1", "2024-01-01"),
        ("T6", "C1", "p", "Home & Kitchen", "6", "1", "2024-01-01"),
        ("T7", "C1", "p", "Electronics", "7", "1", "2024-01-01"),
    ]
    return cleaning.clean_sales(spark.createDataFrame(rows, SALE_RAW))


def test_partitioned_roundtrip_keeps_category_text_and_replaces_partitions(spark, scratch):
    path = os.path.join(scratch, "by_category")
    old = spark.createDataFrame(
        [("X", "C", "p", "Gone", 1.0, 1, dt.date(2024, 1, 1), 1.0)], CLEAN_SALE
    )
    write_table(old, path, partition_by=["category"])
    clean = _clean(spark)
    write_table(clean, path, partition_by=["category"])
    back = read_partitioned(spark, path, CLEAN_SALE)
    assert back.columns == list(CLEAN_SALE.fieldNames())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    one = read_category(spark, path, "Electronics")
    assert [r.transaction_id for r in one.collect()] == ["T7"]
    assert "PartitionFilters: [isnotnull(category" in one._jdf.queryExecution().executedPlan().toString()
    assert [r.transaction_id for r in read_category(spark, path, None).collect()] == ["T3"]


def test_csv_export_roundtrip(spark, scratch):
    path = os.path.join(scratch, "ranking")
    df = spark.createDataFrame(
        [("a, b", 3.0), ('say "hi"', 2.0), (None, 1.5), ("Électro ", 1.0)], "category string, category_revenue double"
    )
    export_csv(df.limit(1), path)
    export_csv(df.repartition(3).orderBy(F.desc("category_revenue")), path)
    back = [tuple(r) for r in read_csv_export(spark, path, "category string, category_revenue double").collect()]
    assert back == [("a, b", 3.0), ('say "hi"', 2.0), (None, 1.5), ("Électro ", 1.0)]


def test_serving_tables_hold_values_in_rank_order(spark, scratch):
    rows = [(f"T{i}", f"C{i % 3}", f"p{i % 12:02}", f"c{i % 5}", str(i + 0.25), "2", "2024-01-01") for i in range(60)]
    jobs.run_batch(spark, spark.createDataFrame(rows, SALE_RAW), scratch)
    jobs.publish_kpis(spark, scratch)

    def read(name):
        return [tuple(r) for r in read_csv_export(spark, f"{scratch}/serving/{name}", jobs.SERVING_SCHEMAS[name]).collect()]

    by_category = {f"c{k}": sum(2 * (i + 0.25) for i in range(60) if i % 5 == k) for k in range(5)}
    assert read("category_revenue") == sorted(by_category.items(), key=lambda r: -r[1])
    assert read("top_products") == [(f"p{k:02}", 10) for k in range(10)]
    assert read("total_revenue") == [(sum(by_category.values()),)]
    means = {f"C{k}": sum(2 * (i + 0.25) for i in range(60) if i % 3 == k) / 20 for k in range(3)}
    assert dict(read("avg_transaction")) == means


def test_csv_cells_are_typed_like_all_others(spark, scratch):
    path = os.path.join(scratch, "typed")
    os.makedirs(path)
    prices = ["1.5f", "0x1p3", "Infinity", " Inf ", "2.50", "NaN"]
    with open(os.path.join(path, "sales.csv"), "w") as out:
        out.write("a,b,c,d,e,f,g\n" + "".join(f"T,C,p,c,{p},2.0,2024-01-01\n" for p in prices))
    rows = read_sales_csv(spark, path).collect()
    assert [str(r.price) for r in rows] == ["None", "None", "None", "inf", "2.5", "nan"]
    assert all(r.quantity is None for r in rows)


def test_event_log_snapshot(spark, scratch):
    missing = read_event_log(spark, os.path.join(scratch, "nothing-here"))
    assert missing.count() == 0 and missing.schema == EVENT
    log_dir = os.path.join(scratch, "log")
    src = os.path.join(scratch, "src")
    spark.createDataFrame([(1, "a", 1.0, "c", "2026-02-01 00:00:00")], EVENT).write.parquet(src)
    q = (
        spark.readStream.schema(EVENT).parquet(src).writeStream.format("parquet")
        .option("path", log_dir).option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    # A data file no batch committed, as a crashed batch would leave it.
    spark.createDataFrame([(9, "z", 9.0, "z", "x")], EVENT).write.parquet(os.path.join(scratch, "stray"))
    stray = [f for f in os.listdir(os.path.join(scratch, "stray")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(scratch, "stray", stray), os.path.join(log_dir, "part-99999-stray.parquet"))
    assert [r.user_id for r in read_event_log(spark, log_dir).collect()] == [1]


def test_batch_job_outputs_and_rerun(spark, scratch):
    raw = spark.createDataFrame(
        [
            ("T1", "C1", "p", "a/b", "1", "1", "2024-01-01"),
            ("T1", "C1", "p", "a/b", "1", "1", "2024-01-01"),
            ("T2", "C2", "q", None, "0", "1", "2024-01-01"),
        ],
        SALE_RAW,
    )
    for _ in range(2):
        result = jobs.run_batch(spark, raw, scratch, quarantine=True)
    assert (result.raw_rows, result.clean_rows, result.removed_rows) == (3, 1, 2)
    reasons = sorted(r.reason for r in spark.read.parquet(jobs.quarantine_path(scratch)).collect())
    assert reasons == ["duplicate", "not_positive"]
    for sub in ("clean/parquet", "clean/partitioned_by_category", "curated/category_revenue",
                "curated/top_products", "curated/avg_transaction"):
        assert spark.read.parquet(os.path.join(scratch, sub)).count() == 1
    counts = {r.output: r.rows for r in jobs.publish_kpis(spark, scratch).collect()}
    assert counts == {"total_revenue": 1, "top_products": 1, "category_revenue": 1, "avg_transaction": 1}
