"""Ingest of landed JSON event files into the append-only event log.

Files are picked up oldest first, at most ``max_files`` per micro-batch,
and every non-blank line becomes one event exactly as the batch line
parser reads it (the same expressions run in both).  Nothing is validated,
de-duplicated or reordered.  The Parquet file sink records each committed
batch in ``_spark_metadata`` and the checkpoint records which files were
read, so a restart neither loses nor repeats a file and readers of the log
never see the output of an unfinished batch.

Producers must land each file atomically under a new name (write, then
rename); the source tracks files by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.operators.drops import parse_lines
from kassa.session import make_folder

DEFAULT_TRIGGER = "5 seconds"
INTAKE = "intake"
FILES_PER_TASK = 1000
WHOLE_FILE = "path string, modificationTime timestamp, length long, content binary"
MAX_LENGTH = 2**31 - 1
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bound_tasks(spark: SparkSession, max_files: int) -> int:
    """How many tasks may read a micro-batch of up to ``max_files`` small files.

    Spark looks up the files of every micro-batch again, by default in a task
    for each. This bounds those tasks, for all later reads of the session, to
    the same number; a lower bound set before stays.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-max_files // FILES_PER_TASK))
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, tasks)
    return tasks


def _whole_files(spark: SparkSession, landing_dir: str, options: dict[str, int], tasks: int) -> DataFrame:
    """The lines of landed files, each file read in one piece and split as the
    text source splits it: at any line break, without a byte order mark."""
    files = spark.readStream.format("binaryFile").schema(WHOLE_FILE).options(**options).load(landing_dir).coalesce(tasks)
    # Plain replacements: a pattern would be tried at every character of a file.
    broken = F.replace(F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    text = F.when(broken.startswith("\ufeff"), F.substring(broken, 2, MAX_LENGTH)).otherwise(broken)
    lines = F.split(text, "\n")
    ended = F.when(text.endswith("\n"), F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    return files.where("length > 0").select(F.explode(ended).alias("value"), F.col("modificationTime").alias("landed"))


def read_event_stream(spark: SparkSession, landing_dir: str, max_files: int = 1, small_files: bool = False) -> DataFrame:
    """Streaming events from the JSON-lines files landing in ``landing_dir``.

    The folder is created if it does not exist, so the ingest can start before
    the first file lands. Each micro-batch reports when the first and the last
    of its files landed and how many lines they hold (``INTAKE`` in the progress
    of the query). Small files are read many to a task, so that the log does not
    consist of small files too. Files found but not yet taken in are remembered
    for the next micro-batches, instead of listing the whole folder for each.

    ``small_files`` opens each file at a fraction of the cost, but holds it in
    memory as a whole and does not decompress it. Both ways give the same events
    and can take turns on one checkpoint.
    """
    make_folder(spark, landing_dir)
    tasks = bound_tasks(spark, max_files)
    options = {"maxFilesPerTrigger": max_files, "maxCachedFiles": max(10_000, 20 * max_files)}
    if small_files:
        lines = _whole_files(spark, landing_dir, options, tasks)
    else:
        text = spark.readStream.options(**options).text(landing_dir).coalesce(tasks)
        lines = text.select("value", F.col("_metadata.file_modification_time").alias("landed"))
    landed = F.unix_micros("landed")
    intake = [F.min(landed).alias("first_landed"), F.max(landed).alias("last_landed"), F.count(F.lit(1)).alias("lines")]
    return parse_lines(lines.observe(INTAKE, *intake), "value")


def start_sink(
    stream: DataFrame,
    log_dir: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to the Parquet log at ``log_dir``.

    ``trigger`` is a processing-time interval; ``None`` processes what is
    available (still honouring the files-per-batch cap) and stops.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", log_dir)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint: str,
    max_files: int = 1,
    trigger: str | None = DEFAULT_TRIGGER,
    small_files: bool = False,
    stream: DataFrame | None = None,
) -> StreamingQuery:
    """Start the ingest of ``landing_dir`` into the log at ``log_dir``.

    Defining a stream lists the whole folder once. To save that at restarts, pass
    the ``stream`` that ``read_event_stream`` gave for this folder; its options then
    hold. The checkpoint alone decides which files are still to be read.
    """
    if stream is None:
        stream = read_event_stream(spark, landing_dir, max_files, small_files)
    return start_sink(stream, log_dir, checkpoint, trigger)
