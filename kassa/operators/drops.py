"""Landed JSON event lines: parsing and per-file monitoring.

A landed file holds one JSON object per line.  Lines are parsed with the
fixed event schema and nothing is validated: a blank line yields no event,
a line that is not one complete JSON object yields an event with every
field null, and a field of the wrong JSON kind is null on its own.  The
same parser options are used by the streaming ingest, so a line parses the
same whether it arrives in a file or sits in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.eventtime import seconds_between, to_event_time
from kassa.operators.events import EVENT_TIME_SQL
from kassa.schemas import EVENT, EVENT_COLUMNS

# Strict JSON: bare NaN/Infinity tokens are not numbers, and a quoted
# "NaN" is a string, which is the wrong kind for a price.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_TEXT_FIELDS = ("product", "city", "timestamp")
# Text fields are read with their JSON kind, so that a number is not taken for text.
_EVENT_KINDS = ", ".join(f"{f.name} {'variant' if f.name in _TEXT_FIELDS else f.dataType.simpleString()}" for f in EVENT)


def is_blank(body: Column) -> Column:
    """True for an empty or white-space-only line."""
    return body.rlike(r"^\s*\z")


def is_json_object(body: Column) -> Column:
    """True when the line is one complete JSON object and nothing else.

    The parser stops at the end of the first value. No text can follow it where
    the first closing brace ends the line, as in most events. Elsewhere such text
    shows when the line stands inside a list, where it must be the only item, and
    inside an object. Single quotes are no JSON.
    """
    complete = F.from_json(body, "map<string,string>", JSON_OPTIONS).isNotNull()
    ends = F.instr(body, "}") == F.length(body)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(complete & (ends | (F.json_object_keys(body).isNotNull() & alone & closed)), F.lit(False))


def parse_event(body: Column) -> Column:
    """The event struct of a non-blank line; all fields null unless the line
    is a complete JSON object. The line is read once for all its fields."""

    def typed(read: Column) -> Column:
        return F.struct(
            *(
                F.when(F.schema_of_variant(read[c]) == "STRING", read[c].cast("string")).alias(c) if c in _TEXT_FIELDS else read[c].alias(c)
                for c in EVENT_COLUMNS
            )
        )

    read = F.array(F.from_json(body, _EVENT_KINDS, JSON_OPTIONS))
    return F.when(is_json_object(body), F.transform(read, typed)[0])


def event_fields(struct_col: str = "e") -> list[Column]:
    """The five event columns out of a parsed struct column."""
    return [F.col(f"{struct_col}.{c}").alias(c) for c in EVENT_COLUMNS]


def parse_lines(lines: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Events of a frame of text lines: blank lines dropped, every other line
    one event.  Columns ``keep`` are carried along in front."""
    parsed = lines.where(~is_blank(F.col(body))).select(*keep, parse_event(F.col(body)).alias("e"))
    return parsed.select(*keep, *event_fields("e"))


def parse_event_lines(drops: DataFrame) -> DataFrame:
    """One event per non-blank line: ``file_name``, ``line_no`` and the five
    event fields, typed by the fixed schema."""
    return parse_lines(drops, "body", ("file_name", "line_no"))


# Why a landed line is no usable event, in the order in which it is checked.
UNUSABLE = ("unreadable", "no_user", "no_price", "no_time")


def judged_lines(drops: DataFrame) -> DataFrame:
    """Every non-blank landed line: where it came from, its event with the time
    parsed, and the ``reason`` why it can't be used, null for a usable event."""
    parsed = drops.where(~is_blank(F.col("body"))).select("file_name", "line_no", "body", parse_event(F.col("body")).alias("e"))
    timed = parsed.select(*parsed.columns, to_event_time(F.col("e.timestamp")).alias("time"))
    broken = [F.col("e").isNull(), F.col("e.user_id").isNull(), F.col("e.price").isNull(), F.col("time").isNull()]
    reason = F.coalesce(*(F.when(rule, F.lit(name)) for rule, name in zip(broken, UNUSABLE)))
    return timed.select("file_name", "line_no", "body", "e.user_id", "e.product", "e.price", "e.city", F.col("time").alias("timestamp"), reason.alias("reason"))


def usable_events(judged: DataFrame) -> DataFrame:
    """The distinct usable events and how many ``copies`` of each arrived, in
    whichever files. Producers send an event again when in doubt, so events
    equal in all five values are one."""
    return judged.where("reason is null").groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def unusable_lines(judged: DataFrame) -> DataFrame:
    """The lines that give no usable event, each with the reason."""
    return judged.where("reason is not null").select("file_name", "line_no", "body", "reason")


def ingest_file_report(drops: DataFrame) -> DataFrame:
    """Per landed file: landing time, lines, blank lines, events, unreadable
    lines, earliest and latest valid event time, and the landing lag of the
    earliest event in whole seconds (negative for events from the future)."""
    lines = drops.select(
        "file_name",
        "dropped_at",
        "body",
        is_blank(F.col("body")).alias("blank"),
        parse_event(F.col("body")).alias("e"),
    )
    per_file = (
        lines.select(
            "file_name",
            "dropped_at",
            "blank",
            (~F.col("blank") & F.col("e").isNull()).alias("unreadable"),
            F.when(~F.col("blank"), to_event_time(F.col("e.timestamp"))).alias("event_time"),
        )
        .groupBy("file_name")
        .agg(
            F.max("dropped_at").alias("dropped_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if("blank").alias("blank"),
            F.count_if("unreadable").alias("unreadable"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return per_file.select(
        "file_name",
        "dropped_at",
        "lines",
        "blank",
        (F.col("lines") - F.col("blank")).alias("events"),
        "unreadable",
        "first_event_time",
        "last_event_time",
        seconds_between(F.col("first_event_time"), F.col("dropped_at")).alias("max_lag_seconds"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``event_drops``, used by the tests.

_JSON_FIELDS_SQL = """
  CASE WHEN json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(body, '$.user_id') AS INTEGER) IS NOT NULL
       THEN CAST(json_extract(body, '$.user_id') AS INTEGER) END AS user_id,
  CASE WHEN json_type(body, '$.product') = 'VARCHAR' THEN json_extract_string(body, '$.product') END AS product,
  CASE WHEN json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(body, '$.price') AS DOUBLE) END AS price,
  CASE WHEN json_type(body, '$.city') = 'VARCHAR' THEN json_extract_string(body, '$.city') END AS city,
  CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(body, '$.timestamp') END
    AS timestamp"""

EVENT_LINES_SQL = f"""
SELECT file_name, line_no,
{_JSON_FIELDS_SQL}
FROM (SELECT file_name, line_no,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
      FROM event_drops WHERE NOT regexp_full_match(body, '\\s*'))"""

INGEST_FILE_REPORT_SQL = f"""
WITH checked AS (
  SELECT file_name, dropped_at, body,
         regexp_full_match(body, '\\s*') AS blank,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM event_drops
),
lines AS (
  SELECT file_name, dropped_at, blank, NOT blank AND NOT is_object AS unreadable,
         CASE WHEN is_object AND json_type(CASE WHEN is_object THEN body END, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(CASE WHEN is_object THEN body END, '$.timestamp') END AS timestamp
  FROM checked
),
timed AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM lines)
SELECT file_name, max(dropped_at) AS dropped_at, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE NOT blank) AS events,
       count(*) FILTER (WHERE unreadable) AS unreadable,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CAST(trunc(epoch_us(max(dropped_at) - min(event_time)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM timed GROUP BY file_name"""

EVENT_CLEAN_SQL = f"""
WITH timed AS (SELECT * REPLACE ({EVENT_TIME_SQL} AS timestamp) FROM ({EVENT_LINES_SQL}))
SELECT user_id, product, price, city, timestamp, count(*) AS copies FROM timed
WHERE user_id IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
