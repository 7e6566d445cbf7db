"""The event cleaning job: landed lines to a table of distinct, complete events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators.drops import judged_lines, unusable_lines, usable_events
from kassa.plans.inputs import event_drops
from kassa.session import run_folder
from kassa.sources.tables import read_table, write_table


def clean_events(spark: SparkSession, drops: DataFrame, root: str) -> DataFrame:
    """Write the usable events of ``drops`` to ``events`` and all other lines to
    ``quarantine`` under ``root``, replacing both; return the events.

    ``copies`` summed over the events, plus the quarantined lines, gives the
    number of non-blank lines, so no line goes missing.
    """
    judged = judged_lines(drops)
    write_table(usable_events(judged), f"{root}/events")
    write_table(unusable_lines(judged), f"{root}/quarantine")
    return read_table(spark, f"{root}/events")


def event_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the folder's landed lines; its rows are the events."""
    return clean_events(spark, event_drops(spark, data_dir), run_folder(spark, "event_clean_job"))
