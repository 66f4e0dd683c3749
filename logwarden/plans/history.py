"""Per-address history maintained by merging each new batch of daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timefmt import iso_week_label, log_name_date
from logwarden.operators import history, summarize
from logwarden.plans import daily
from logwarden.session import cut_lineage, run_folder


def ip_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of every client address after merging the log files week by week.

    Daily summaries arrive grouped by the ISO week of their file date; each group
    is merged into the stored history, and the first group is merged a second
    time at the end, which leaves the table unchanged.
    """
    root = run_folder(spark, "ip_history_upsert") + "/history"
    summary = summarize.ip_summary(daily.requests(spark, tables_dir, daily.SUMMARY_INPUT), ("source",)).withColumn(
        "_week", F.coalesce(iso_week_label(log_name_date(F.col("source"))), F.lit(""))
    )
    summary = cut_lineage(summary)
    weeks = sorted(r["_week"] for r in summary.select("_week").distinct().collect())
    for week in [*weeks, *weeks[:1]]:
        history.merge_daily_summaries(spark, root, summary.filter(F.col("_week") == week).drop("_week"))
    return history.history_table(spark, root)
