"""Loading exports one by one gives what cleaning everything at once gives."""

import os

from pyspark.sql import functions as F

from kassa.operators import sales
from kassa.operators.cleaning import clean_sales
from kassa.plans import loads
from kassa.schemas import SALE_RAW
from tests.oracle import data_dir


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def _same_as_cleaning(spark, root, raw):
    clean = clean_sales(raw)
    curated = loads.read_curated(spark, root)
    assert _rows(loads.read_loaded_lines(spark, root)) == _rows(clean)
    assert _rows(curated["category_revenue"]) == _rows(sales.revenue_by_category(clean))
    assert [tuple(r) for r in curated["top_products"].collect()] == [tuple(r) for r in sales.top_products(clean).collect()]
    assert _rows(curated["avg_transaction"]) == _rows(sales.avg_value_by_customer(clean))


def test_every_load_equals_cleaning_all_so_far(spark, scratch):
    raw = spark.read.schema(SALE_RAW).parquet(os.path.join(data_dir("odd"), "transactions_raw.parquet"))
    raw.withColumn("n", F.monotonically_increasing_id() % 3).write.parquet(f"{scratch}/dealt")
    dealt = spark.read.parquet(f"{scratch}/dealt")
    root = f"{scratch}/sales"
    for n in range(3):
        result = loads.load_export(spark, dealt.where(F.col("n") == n).drop("n"), root, f"export {n}")
        assert result.loaded and result.version == n
        _same_as_cleaning(spark, root, dealt.where(F.col("n") <= n).drop("n"))


def test_loading_again_changes_nothing(spark, scratch):
    rows = [("T1", "C1", None, "a", "1.5", "2", "2024-01-05"), ("T1", "C1", None, "a", "1.5", "2", "2024-01-05"), ("T2", "C1", "p", None, "2", "1", "2024-02-05")]
    raw = spark.createDataFrame(rows, SALE_RAW)
    assert loads.load_export(spark, raw, scratch, "january") == loads.LoadResult(0, 2, True)
    assert loads.load_export(spark, raw, scratch, "january") == loads.LoadResult(0, 0, False)
    assert loads.load_export(spark, raw, scratch, "sent again") == loads.LoadResult(1, 0, True)
    assert loads.load_export(spark, raw.limit(0), scratch, "empty") == loads.LoadResult(2, 0, True)
    _same_as_cleaning(spark, scratch, raw)


def test_old_months_are_not_read(spark, scratch):
    def line(day):
        return spark.createDataFrame([("T1", "C1", "p", "a", "1", "1", day)], SALE_RAW)

    loads.load_export(spark, line("2024-01-05"), scratch, "january")
    lines = clean_sales(line("2024-02-05")).withColumn(loads.MONTH, F.date_format("transaction_date", "yyyy-MM"))
    plan = loads._new_lines(lines, scratch, {"january": 0})._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan and "2024-02" in plan


def test_a_load_that_died_is_repeated(spark, scratch):
    raw = spark.createDataFrame([("T1", "C1", "p", "a", "1", "1", "2024-01-05")], SALE_RAW)
    loads.load_export(spark, raw, scratch, "one")
    # Made up: lines that a load wrote before it died, without recording them.
    spark.read.parquet(f"{scratch}/lines/v=0").write.parquet(f"{scratch}/lines/v=1")
    _same_as_cleaning(spark, scratch, raw)
    more = spark.createDataFrame([("T2", "C1", "p", "a", "1", "1", "2024-01-05")], SALE_RAW)
    loads.load_export(spark, more, scratch, "two")
    _same_as_cleaning(spark, scratch, raw.union(more))


def test_nothing_loaded_yet(spark, scratch):
    assert loads.read_loaded_lines(spark, scratch).count() == 0
    assert [t.count() for t in loads.read_curated(spark, scratch).values()] == [0, 0, 0]
