"""Cleaning of raw sales lines.

The chain types the raw cells, then keeps a line only when it is complete
(ids, price and quantity present, price not NaN), strictly positive and
dated; lines equal in all seven typed values count once.  A shared
transaction id alone never merges lines: one receipt has several lines.

Scale notes.  Every rule is a per-row predicate, so Catalyst merges them
into one filter that runs before the de-duplication shuffle.  The
de-duplication is a hash aggregate with a map-side partial step: a group of
copies, however hot, collapses inside each map task before anything is
shuffled.  The quarantine works on distinct raw variants with their counts
and re-expands the copies in bounded chunks spread over many tasks, so a
group holding a third of all rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.cells import present, to_price, to_quantity, to_sale_date, typed_sales
from kassa.schemas import SALE_COLUMNS

REQUIRED = ("transaction_id", "customer_id", "price", "quantity")
REASONS = ("duplicate", "missing", "not_positive", "bad_date")

# Copies of one raw line are re-emitted in chunks of at most this many rows,
# one chunk per task slot after a shuffle.
COPY_CHUNK_ROWS = 100_000


# --------------------------------------------------------------------------
# Single rules


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (null equals null,
    NaN equals NaN)."""
    return df.distinct()


def require_present(df: DataFrame, cols=REQUIRED) -> DataFrame:
    """Drop rows with a null in any of ``cols``, or NaN in a floating one."""
    return df.dropna(how="any", subset=list(cols))


def require_positive(df: DataFrame, cols=("price", "quantity")) -> DataFrame:
    """Keep rows whose ``cols`` are all strictly positive.  A null fails; a
    NaN price passes (NaN sorts above every number)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def parse_date(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Replace the date text with a date, strictly ``yyyy-MM-dd``; any other
    form becomes null."""
    return df.withColumn(col, to_sale_date(F.col(col)))


def require_valid_date(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Parse the date strictly and keep rows where it parsed."""
    return parse_date(df, col).where(F.col(col).isNotNull())


def with_line_total(df: DataFrame) -> DataFrame:
    """Add ``total_amount = price * quantity`` as an unrounded double."""
    return df.withColumn("total_amount", F.col("price") * F.col("quantity"))


# --------------------------------------------------------------------------
# The chain


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw sales cells (seven text columns) to the clean layer.

    Columns: the seven sales columns typed (date as ``DATE``) plus
    ``total_amount``.
    """
    typed = typed_sales(raw)
    kept = require_valid_date(require_positive(require_present(typed)))
    return with_line_total(drop_exact_duplicates(kept))


def clean_typed_sales(typed: DataFrame) -> DataFrame:
    """The same chain for lines already read with the declared types (for
    example by the CSV scan), where the date is still text."""
    kept = require_valid_date(require_positive(require_present(typed)))
    return with_line_total(drop_exact_duplicates(kept))


def _is_missing() -> Column:
    return (
        F.col("transaction_id").isNull()
        | F.col("customer_id").isNull()
        | F.col("price").isNull()
        | F.col("quantity").isNull()
        | F.isnan(F.col("price"))
    )


def _first_broken_rule() -> Column:
    """Reason a typed line (date parsed) is rejected, or null when it is clean."""
    return (
        F.when(_is_missing(), F.lit("missing"))
        .when((F.col("price") <= 0) | (F.col("quantity") <= 0), F.lit("not_positive"))
        .when(F.col("transaction_date").isNull(), F.lit("bad_date"))
    )


def row_audit(raw: DataFrame) -> DataFrame:
    """One row: ``raw_rows``, ``clean_rows`` (distinct clean lines) and
    ``removed_rows``.

    One pass: the typed lines are grouped once (copies collapse map-side),
    and both counts come from that grouping.
    """
    keyed = (
        typed_sales(raw, parse_dates=True)
        .groupBy(*SALE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("n", _first_broken_rule().isNull().alias("clean"))
    )
    audit = keyed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(F.col("clean")).cast("long").alias("clean_rows"),
    )
    return audit.select("raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"))


# --------------------------------------------------------------------------
# Quarantine


def _raw_variants(raw: DataFrame) -> DataFrame:
    """Distinct raw lines with their number of copies, their typed values,
    and for each group of typed-equal variants the one that survives
    de-duplication (``survivor``) with the rule it breaks (``reason``)."""
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in SALE_COLUMNS]
    variants = raw.select(*raw_cols).groupBy(*[f"raw_{c}" for c in SALE_COLUMNS]).agg(F.count(F.lit(1)).alias("n"))
    typed = variants.select(
        "*",
        present(F.col("raw_transaction_id")).alias("transaction_id"),
        present(F.col("raw_customer_id")).alias("customer_id"),
        present(F.col("raw_product")).alias("product"),
        present(F.col("raw_category")).alias("category"),
        to_price(F.col("raw_price")).alias("price"),
        to_quantity(F.col("raw_quantity")).alias("quantity"),
        to_sale_date(present(F.col("raw_transaction_date"))).alias("transaction_date"),
    )
    # A window over typed-equal variants: its partitions hold the few raw
    # spellings of one typed line, never the copies themselves.
    by_line = Window.partitionBy(*SALE_COLUMNS).orderBy(*[F.asc_nulls_first(f"raw_{c}") for c in SALE_COLUMNS])
    return typed.select(
        *[f"raw_{c}" for c in SALE_COLUMNS],
        "n",
        (F.row_number().over(by_line) == 1).alias("survivor"),
        _first_broken_rule().alias("reason"),
    )


def _spread_copies(rows: DataFrame, count_col: str, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Emit each row ``count_col`` times, in chunks of at most ``chunk_rows``
    that are shuffled apart before being expanded.  The copies carry their
    chunk number ``_chunk`` and their number ``_copy`` (from 1) in it."""
    chunks = rows.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk_rows).cast("long"))).alias("_chunk")
    )
    spread = chunks.repartition(*[F.col(c) for c in chunks.columns if c != count_col])
    size = F.least(F.lit(chunk_rows).cast("long"), F.col(count_col) - F.col("_chunk") * chunk_rows)
    return spread.select(
        *[c for c in rows.columns if c != count_col],
        "_chunk",
        F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy"),
    )


def rejected_rows(raw: DataFrame, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Every raw line that cleaning removes, as its seven raw cells and the
    first rule it breaks: ``duplicate``, ``missing``, ``not_positive`` or
    ``bad_date``.

    Of k lines with equal typed values one is judged by the rules and k - 1
    are duplicates.  Together with the clean lines they account for every
    input line.  Each distinct raw line is expanded once into all of its
    removed copies, the first one carrying the survivor's reason when the
    survivor itself is rejected, so the input is read and grouped once.
    """
    v = _raw_variants(raw)
    judged = F.col("survivor") & F.col("reason").isNotNull()
    removed = (
        F.col("n") - F.when(F.col("survivor"), 1).otherwise(0) + F.when(judged, 1).otherwise(0)
    ).cast("long")
    rows = v.select(
        *[F.col(f"raw_{c}").alias(c) for c in SALE_COLUMNS],
        F.when(judged, F.col("reason")).alias("_first_reason"),
        removed.alias("_removed"),
    ).where(F.col("_removed") > 0)
    first = (F.col("_chunk") == 0) & (F.col("_copy") == 1) & F.col("_first_reason").isNotNull()
    return _spread_copies(rows, "_removed", chunk_rows).select(
        *SALE_COLUMNS, F.when(first, F.col("_first_reason")).otherwise(F.lit("duplicate")).alias("reason")
    )


def rejection_reason_counts(raw: DataFrame) -> DataFrame:
    """Removed lines per reason; all four reasons always appear."""
    v = _raw_variants(raw)
    totals = v.agg(
        F.coalesce(F.sum(F.col("n") - F.when(F.col("survivor"), 1).otherwise(0)), F.lit(0)).alias("duplicate"),
        *[
            F.count_if(F.col("survivor") & (F.col("reason") == F.lit(r))).alias(r)
            for r in ("missing", "not_positive", "bad_date")
        ],
    )
    pairs = ", ".join(f"'{r}', cast({r} as bigint)" for r in REASONS)
    return totals.selectExpr(f"stack({len(REASONS)}, {pairs}) as (reason, rows)")


# --------------------------------------------------------------------------
# Profile


def raw_cell_quality(raw: DataFrame) -> DataFrame:
    """Per raw column: ``rows``, ``empty_cells`` (null or ``""``) and
    ``invalid_cells`` (non-empty text that its type rejects).  One pass with a
    single-row aggregate."""
    typed = {
        "price": to_price(F.col("price")),
        "quantity": to_quantity(F.col("quantity")),
        "transaction_date": to_sale_date(F.col("transaction_date")),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in SALE_COLUMNS:
        empty = F.col(c).isNull() | (F.col(c) == F.lit(""))
        aggs.append(F.count_if(empty).alias(f"{c}__empty"))
        if c in typed:
            aggs.append(F.count_if(~empty & typed[c].isNull()).alias(f"{c}__invalid"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__invalid"))
    one = raw.agg(*aggs)
    parts = ", ".join(f"'{c}', rows, `{c}__empty`, `{c}__invalid`" for c in SALE_COLUMNS)
    return one.selectExpr(
        f"stack({len(SALE_COLUMNS)}, {parts}) as (column_name, rows, empty_cells, invalid_cells)"
    ).select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("empty_cells").cast("long"),
        F.col("invalid_cells").cast("long"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``transactions_raw``, used by the tests.

TYPED_SALES_SQL = r"""
typed AS (
  SELECT
    nullif(transaction_id, '') AS transaction_id,
    nullif(customer_id, '') AS customer_id,
    nullif(product, '') AS product,
    nullif(category, '') AS category,
    CASE regexp_extract(price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)\s*$', 1)
      WHEN '' THEN NULL
      WHEN 'NaN' THEN 'NaN'::DOUBLE
      WHEN 'Inf' THEN 'Infinity'::DOUBLE
      WHEN '-Inf' THEN '-Infinity'::DOUBLE
      ELSE TRY_CAST(regexp_extract(price, '^\s*(\S+)\s*$', 1) AS DOUBLE)
    END AS price,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    nullif(transaction_date, '') AS transaction_date
  FROM transactions_raw
)"""

CLEAN_SALES_SQL = (
    "WITH "
    + TYPED_SALES_SQL
    + r""",
dated AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date)
  FROM typed
),
clean AS (
  SELECT DISTINCT * FROM dated
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(price)
    AND price > 0 AND quantity > 0 AND transaction_date IS NOT NULL
)
SELECT *, price * quantity AS total_amount FROM clean"""
)

DEDUPE_ROWS_SQL = "WITH " + TYPED_SALES_SQL + "\nSELECT DISTINCT * FROM typed"

REQUIRE_PRESENT_SQL = (
    "WITH "
    + TYPED_SALES_SQL
    + """
SELECT * FROM typed
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(price)"""
)

REQUIRE_POSITIVE_SQL = (
    "WITH "
    + TYPED_SALES_SQL
    + """
SELECT * FROM typed WHERE (price > 0 OR isnan(price)) AND quantity > 0"""
)

PARSE_DATE_SQL = (
    "WITH "
    + TYPED_SALES_SQL
    + r"""
SELECT * REPLACE (
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date)
FROM typed"""
)

REQUIRE_VALID_DATE_SQL = "SELECT * FROM (" + PARSE_DATE_SQL + ") WHERE transaction_date IS NOT NULL"

LINE_TOTAL_SQL = (
    "WITH "
    + TYPED_SALES_SQL
    + """
SELECT *, price * quantity AS total_amount FROM typed"""
)

ROW_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM transactions_raw) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_SALES_SQL})) AS clean_rows,
       (SELECT count(*) FROM transactions_raw) - (SELECT count(*) FROM ({CLEAN_SALES_SQL})) AS removed_rows
"""

_JUDGED_SQL = (
    "WITH "
    + TYPED_SALES_SQL.replace(
        "FROM transactions_raw",
        """, transaction_id AS raw_transaction_id, customer_id AS raw_customer_id, product AS raw_product,
    category AS raw_category, price AS raw_price, quantity AS raw_quantity,
    transaction_date AS raw_transaction_date
  FROM transactions_raw""",
    )
    + r""",
judged AS (
  SELECT *,
    row_number() OVER (
      PARTITION BY transaction_id, customer_id, product, category, price, quantity, transaction_date
      ORDER BY raw_transaction_id NULLS FIRST, raw_customer_id NULLS FIRST, raw_product NULLS FIRST,
               raw_category NULLS FIRST, raw_price NULLS FIRST, raw_quantity NULLS FIRST,
               raw_transaction_date NULLS FIRST) AS copy_no,
    CASE
      WHEN transaction_id IS NULL OR customer_id IS NULL OR price IS NULL OR quantity IS NULL OR isnan(price)
        THEN 'missing'
      WHEN price <= 0 OR quantity <= 0 THEN 'not_positive'
      WHEN NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND TRY_CAST(transaction_date AS DATE) IS NOT NULL, false) THEN 'bad_date'
    END AS rule
  FROM typed
)"""
)

REJECTED_ROWS_SQL = (
    _JUDGED_SQL
    + """
SELECT raw_transaction_id AS transaction_id, raw_customer_id AS customer_id, raw_product AS product,
       raw_category AS category, raw_price AS price, raw_quantity AS quantity,
       raw_transaction_date AS transaction_date,
       CASE WHEN copy_no > 1 THEN 'duplicate' ELSE rule END AS reason
FROM judged WHERE copy_no > 1 OR rule IS NOT NULL"""
)

REJECTION_REASON_COUNTS_SQL = (
    _JUDGED_SQL
    + """
SELECT r.reason, CAST(count(j.reason) AS BIGINT) AS rows
FROM (VALUES ('duplicate'), ('missing'), ('not_positive'), ('bad_date')) AS r(reason)
LEFT JOIN (SELECT CASE WHEN copy_no > 1 THEN 'duplicate' ELSE rule END AS reason FROM judged) AS j
  ON j.reason = r.reason
GROUP BY r.reason"""
)

RAW_CELL_QUALITY_SQL = (
    "WITH "
    + TYPED_SALES_SQL.replace(
        "FROM transactions_raw",
        """, transaction_id AS raw_transaction_id, customer_id AS raw_customer_id, product AS raw_product,
    category AS raw_category, price AS raw_price, quantity AS raw_quantity,
    transaction_date AS raw_transaction_date
  FROM transactions_raw""",
    )
    + r"""
SELECT column_name, rows, empty_cells, invalid_cells FROM (
  SELECT 1 AS o, 'transaction_id' AS column_name, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(raw_transaction_id, '') = '') AS empty_cells, 0::BIGINT AS invalid_cells
  FROM typed
  UNION ALL SELECT 2, 'customer_id', count(*), count(*) FILTER (WHERE coalesce(raw_customer_id, '') = ''), 0
  FROM typed
  UNION ALL SELECT 3, 'product', count(*), count(*) FILTER (WHERE coalesce(raw_product, '') = ''), 0 FROM typed
  UNION ALL SELECT 4, 'category', count(*), count(*) FILTER (WHERE coalesce(raw_category, '') = ''), 0 FROM typed
  UNION ALL SELECT 5, 'price', count(*), count(*) FILTER (WHERE coalesce(raw_price, '') = ''),
         count(*) FILTER (WHERE coalesce(raw_price, '') <> '' AND price IS NULL) FROM typed
  UNION ALL SELECT 6, 'quantity', count(*), count(*) FILTER (WHERE coalesce(raw_quantity, '') = ''),
         count(*) FILTER (WHERE coalesce(raw_quantity, '') <> '' AND quantity IS NULL) FROM typed
  UNION ALL SELECT 7, 'transaction_date', count(*), count(*) FILTER (WHERE coalesce(raw_transaction_date, '') = ''),
         count(*) FILTER (WHERE coalesce(raw_transaction_date, '') <> ''
           AND NOT coalesce(regexp_full_match(raw_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND TRY_CAST(raw_transaction_date AS DATE) IS NOT NULL, false)) FROM typed
) ORDER BY o"""
)
