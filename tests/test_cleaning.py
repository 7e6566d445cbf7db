"""Cleaning rules, the quarantine and the audit, against brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kassa.functions.cells import typed_sales
from kassa.operators import cleaning
from kassa.schemas import SALE_RAW

# Raw cells mixing good values with the junk the exports contain.
IDS = st.sampled_from(["INV1", "INV2", " ", "", None])
CUSTOMERS = st.sampled_from(["CU1", "GUEST", "", None])
TEXT = st.sampled_from(["Lamp", "lamp", "Lamp ", "Électroménager", "a/b", "01", "", None])
PRICES = st.sampled_from(["5.0", "5.00", "5", "0", "-1.5", "NaN", "Inf", "abc", "$1", "", None, "12,50"])
QUANTITIES = st.sampled_from(["1", "2", "0", "-1", "2.0", " 2", "1e2", "two", "", None])
DATES = st.sampled_from(["2024-02-29", "2024-02-30", "2024/01/05", " 2024-01-05", "2023-01-01", "", None])
ROWS = st.lists(st.tuples(IDS, CUSTOMERS, TEXT, TEXT, PRICES, QUANTITIES, DATES), min_size=0, max_size=40)


def _raw(spark, rows):
    return spark.createDataFrame(rows, SALE_RAW)


def test_identical_lines_count_once_shared_id_does_not_merge(spark):
    rows = [
        ("INV1", "CU1", "Lamp", "Home", "5.0", "1", "2024-01-05"),
        ("INV1", "CU1", "Lamp", "Home", "5.0", "1", "2024-01-05"),
        ("INV1", "CU1", "Lamp", "Home", "5.00", "1", "2024-01-05"),
        ("INV1", "CU1", "Lamp", "Home", "6.0", "1", "2024-01-05"),
        ("INV1", "CU1", "Mug", "Home", "6.0", "1", "2024-01-05"),
    ]
    clean = cleaning.clean_sales(_raw(spark, rows))
    assert clean.count() == 3
    assert clean.columns == [
        "transaction_id", "customer_id", "product", "category", "price", "quantity", "transaction_date", "total_amount"
    ]


def test_nan_only_removed_by_presence_rule(spark):
    rows = [("A", "C", None, None, "NaN", "1", "2024-01-05"), ("B", "C", None, None, "Inf", "1", "2024-01-05"),
            (" ", "C", None, None, "1", "1", "2024-01-05")]
    typed = typed_sales(_raw(spark, rows))
    assert cleaning.require_positive(typed).count() == 3
    assert sorted(r.transaction_id for r in cleaning.require_present(typed).collect()) == [" ", "B"]
    clean = cleaning.clean_sales(_raw(spark, rows)).orderBy("transaction_id").collect()
    assert [r.transaction_id for r in clean] == [" ", "B"]
    assert clean[1].total_amount == float("inf")


def _typed_py(row):
    """Brute-force typing of one raw row, following the same rules."""
    import re

    def present(v):
        return None if v in (None, "") else v

    tid, cid, prod, cat, price, qty, date = row
    p = None
    if price is not None and re.fullmatch(r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)\s*", price):
        core = price.strip()
        p = float("nan") if core == "NaN" else float("inf") if core == "Inf" else float("-inf") if core == "-Inf" else float(core)
    q = None
    if qty is not None and re.fullmatch(r"[+-]?[0-9]+", qty) and -(2**31) <= int(qty) < 2**31:
        q = int(qty)
    d = None
    if date is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        import datetime

        try:
            d = datetime.date.fromisoformat(date)
        except ValueError:
            d = None
    return (present(tid), present(cid), present(prod), present(cat), p, q, d)


def _key(t):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in t)


def _brute_clean(rows):
    out = set()
    for r in rows:
        t = _typed_py(r)
        tid, cid, _, _, p, q, d = t
        if None in (tid, cid, p, q) or p != p or p <= 0 or q <= 0 or d is None:
            continue
        out.add(_key(t))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_clean_matches_brute_force(spark, rows):
    got = {_key(tuple(r)[:7]) for r in cleaning.clean_sales(_raw(spark, rows)).collect()}
    assert got == _brute_clean(rows)
    assert cleaning.clean_sales(_raw(spark, rows)).count() == len(got)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_quarantine_and_clean_account_for_every_line(spark, rows):
    raw = _raw(spark, rows)
    removed = cleaning.rejected_rows(raw, chunk_rows=2).collect()
    clean_n = cleaning.clean_sales(raw).count()
    assert len(removed) + clean_n == len(rows)
    # Every quarantined line is an input line, and no input line is used
    # more often than it occurs.
    inputs = Counter(rows)
    assert not Counter(tuple(r)[:7] for r in removed) - inputs
    # Duplicates: exactly k - 1 of every group of k typed-equal lines.
    groups = Counter(_key(_typed_py(r)) for r in rows)
    dupes = sum(1 for r in removed if r.reason == "duplicate")
    assert dupes == sum(k - 1 for k in groups.values())
    counts = {r.reason: r.rows for r in cleaning.rejection_reason_counts(raw).collect()}
    assert set(counts) == set(cleaning.REASONS)
    assert counts == {k: v for k, v in Counter(r.reason for r in removed).items()} | {
        k: 0 for k in cleaning.REASONS if k not in {r.reason for r in removed}
    }
    audit = cleaning.row_audit(raw).first()
    assert (audit.raw_rows, audit.clean_rows, audit.removed_rows) == (len(rows), clean_n, len(removed))


def test_hot_copy_group_is_spread_over_chunks(spark):
    row = ("INV1", "GUEST", "Lamp", "Home", "5.0", "1", "2024-01-05")
    raw = spark.createDataFrame([row], SALE_RAW).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(2500))).alias("copy")
    ).drop("copy")
    removed = cleaning.rejected_rows(raw, chunk_rows=100)
    assert removed.count() == 2499
    assert removed.where(F.col("reason") != "duplicate").count() == 0


def test_reason_order(spark):
    rows = [
        (None, "C", "p", "c", "-1", "0", "bad"),
        ("T", "C", "p", "c", "-1", "1", "bad"),
        ("T", "C", "p", "c", "1", "1", "bad"),
        ("T", "C", "p", "c", "1", "1", "2024-01-01"),
    ]
    reasons = sorted(r.reason for r in cleaning.rejected_rows(_raw(spark, rows)).collect())
    assert reasons == ["bad_date", "missing", "not_positive"]


def test_empty_input(spark):
    raw = _raw(spark, [])
    assert tuple(cleaning.row_audit(raw).first()) == (0, 0, 0)
    assert {r.reason: r.rows for r in cleaning.rejection_reason_counts(raw).collect()} == dict.fromkeys(
        cleaning.REASONS, 0
    )
    assert [tuple(r) for r in cleaning.raw_cell_quality(raw).collect()][0] == ("transaction_id", 0, 0, 0)


def test_raw_cell_quality(spark):
    rows = [("T", "", None, "x", "NaN", "2.0", "2024-02-30"), ("T", "C", "p", "", "abc", "1", "2024-02-29")]
    got = {r.column_name: (r.rows, r.empty_cells, r.invalid_cells) for r in cleaning.raw_cell_quality(_raw(spark, rows)).collect()}
    assert got == {
        "transaction_id": (2, 0, 0),
        "customer_id": (2, 1, 0),
        "product": (2, 1, 0),
        "category": (2, 1, 0),
        "price": (2, 0, 1),
        "quantity": (2, 0, 1),
        "transaction_date": (2, 0, 1),
    }
