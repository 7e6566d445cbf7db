"""Command line entry points for the jobs: ``python -m kassa <job> ...``.

* ``batch``    raw sales (Parquet cells or CSV export) -> clean, curated layers
* ``load``     one more sales export -> stored lines and curated tables
* ``serve``    clean layer -> four serving CSV tables
* ``ingest``   landed JSON event files -> Parquet event log (runs until stopped)
* ``follow``   landed files -> event log and headline KPIs (runs until stopped)
* ``compact``  event log -> a copy in few files by event day
* ``live``     event log -> every live panel, kept up to date (runs until stopped)
* ``dashboard`` event log -> dashboard panels refreshed every few seconds

Paths may be on any file system Spark reads; checkpoints belong next to the
outputs they protect.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from kassa import config
from kassa.plans import dashboard, jobs
from kassa.plans.loads import load_export
from kassa.schemas import EVENT, SALE_RAW
from kassa.session import make_folder
from kassa.sources.sales_csv import read_sales_cells
from kassa.streaming import follow, ingest, live
from kassa.streaming.compaction import compact_log


def _session(name: str) -> SparkSession:
    return config.apply(SparkSession.builder.appName(f"kassa-{name}")).getOrCreate()


def _raw_sales(spark: SparkSession, args) -> DataFrame:
    if args.csv:
        return read_sales_cells(spark, args.source, multi_line=not args.plain_lines)
    return spark.read.schema(SALE_RAW).parquet(args.source)


def _batch(args) -> None:
    spark = _session("batch")
    raw = _raw_sales(spark, args)
    result = jobs.run_batch(spark, raw, args.root, quarantine=args.quarantine)
    print(json.dumps({"raw_rows": result.raw_rows, "clean_rows": result.clean_rows,
                      "removed_rows": result.removed_rows}))


def _load(args) -> None:
    spark = _session("load")
    result = load_export(spark, _raw_sales(spark, args), args.root, args.name or args.source)
    print(json.dumps(asdict(result)))


def _serve(args) -> None:
    spark = _session("serve")
    for row in jobs.publish_kpis(spark, args.root).collect():
        print(json.dumps(row.asDict()))


def _ingest(args) -> None:
    spark = _session("ingest")
    query = ingest.ingest_events(spark, args.landing, args.log, args.checkpoint, args.max_files, args.trigger)
    query.awaitTermination()


def _follow(args) -> None:
    for query in follow.follow_events(_session("follow"), args.landing, args.root, args.max_files, args.trigger):
        query.awaitTermination()


def _compact(args) -> None:
    print(json.dumps({"version": compact_log(_session("compact"), args.log, args.out)}))


def _live(args) -> None:
    spark = _session("live")
    make_folder(spark, args.log)  # the ingest may not have written anything yet
    stream = spark.readStream.schema(EVENT).parquet(args.log)
    live.run_live_metrics(stream, args.out, args.checkpoint, args.trigger).awaitTermination()


def _dashboard(args) -> None:
    spark = _session("dashboard")
    dashboard.run_dashboard(spark, args.log, args.out, args.every, args.refreshes)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kassa", description=__doc__.split("\n\n")[0])
    jobs_ = parser.add_subparsers(dest="job", required=True)

    def source(p: argparse.ArgumentParser) -> None:
        p.add_argument("source")
        p.add_argument("root")
        p.add_argument("--csv", action="store_true", help="the source is a CSV export with a header line")
        p.add_argument("--plain-lines", action="store_true", help="no cell of the CSV export holds a line break, so files can be split over tasks")

    p = jobs_.add_parser("batch", help="clean raw sales into the clean and curated layers")
    source(p)
    p.add_argument("--quarantine", action="store_true", help="also write every removed line with its reason")
    p.set_defaults(run=_batch)

    p = jobs_.add_parser("load", help="add a sales export to the stored lines and curated tables")
    source(p)
    p.add_argument("--name", help="what the export is remembered by, its path by default")
    p.set_defaults(run=_load)

    p = jobs_.add_parser("serve", help="publish the serving KPI tables from the clean layer")
    p.add_argument("root")
    p.set_defaults(run=_serve)

    p = jobs_.add_parser("ingest", help="append landed JSON event files to the event log")
    p.add_argument("landing")
    p.add_argument("log")
    p.add_argument("checkpoint")
    p.add_argument("--max-files", type=int, default=1, help="files per micro-batch")
    p.add_argument("--trigger", default=ingest.DEFAULT_TRIGGER, help="micro-batch interval")
    p.set_defaults(run=_ingest)

    p = jobs_.add_parser("follow", help="ingest landed files and keep the headline KPIs, from before the first file")
    p.add_argument("landing")
    p.add_argument("root")
    p.add_argument("--max-files", type=int, default=1, help="files per micro-batch")
    p.add_argument("--trigger", default=ingest.DEFAULT_TRIGGER, help="micro-batch interval")
    p.set_defaults(run=_follow)

    p = jobs_.add_parser("compact", help="copy the event log into few files by event day")
    p.add_argument("log")
    p.add_argument("out")
    p.set_defaults(run=_compact)

    p = jobs_.add_parser("live", help="keep every live panel up to date over the event log")
    p.add_argument("log")
    p.add_argument("out")
    p.add_argument("checkpoint")
    p.add_argument("--trigger", default="5 seconds")
    p.set_defaults(run=_live)

    p = jobs_.add_parser("dashboard", help="refresh the dashboard panels from snapshots of the log")
    p.add_argument("log")
    p.add_argument("out")
    p.add_argument("--every", type=float, default=dashboard.REFRESH_SECONDS)
    p.add_argument("--refreshes", type=int, default=None)
    p.set_defaults(run=_dashboard)

    args = parser.parse_args(argv)
    args.run(args)
