"""Per-address summaries, per-minute counts and top lists of the daily job.

All aggregates are plain ``groupBy`` aggregations with map-side partial
aggregation, so a client that sends a large share of all requests is reduced
to one partial row per task before the shuffle.  Top lists use a window
partitioned by the grouping keys and filtered on ``row_number``; Spark plans
this with a partial per-task group limit ahead of the shuffle, so only the top
rows of each task travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.numeric import round2
from logwarden.functions.rules import is_4xx, is_5xx, threat_flags
from logwarden.functions.timefmt import floor_minute, span_minutes

SUMMARY_COLUMNS = (
    "ip",
    "hits",
    "first_seen",
    "last_seen",
    "cnt_4xx",
    "cnt_5xx",
    "pct_4xx",
    "pct_5xx",
    "dur_min",
    "rpm",
)


def ip_summary(requests: DataFrame, by: Sequence[str] = ("source",), **counts: Column) -> DataFrame:
    """Per ``by`` keys and ``ip``: hits, first/last time, 4xx/5xx counts and shares, minutes and rate.

    ``pct_*`` is ``round2(100 * (count / hits))``, the division first.  ``dur_min``
    is the observed span in minutes raised to 1, unrounded; ``rpm`` is
    ``round2(hits / dur_min)``.  ``counts`` are further conditions whose requests are counted, by
    column name.
    """
    keys = [*by, "ip"]
    agg = requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_if(is_4xx(F.col("status"))).alias("cnt_4xx"),
        F.count_if(is_5xx(F.col("status"))).alias("cnt_5xx"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
    )
    return request_rate(
        agg.withColumns(
            {
                "pct_4xx": round2(100.0 * (F.col("cnt_4xx") / F.col("hits"))),
                "pct_5xx": round2(100.0 * (F.col("cnt_5xx") / F.col("hits"))),
            }
        )
    ).select(*by, *SUMMARY_COLUMNS, *counts)


def request_rate(summary: DataFrame) -> DataFrame:
    """Adds ``dur_min`` (span in minutes, at least 1) and ``rpm`` (hits per minute, two places)."""
    dur = span_minutes(F.col("first_seen"), F.col("last_seen"))
    return summary.withColumn("dur_min", dur).withColumn("rpm", round2(F.col("hits") / F.col("dur_min")))


def rank_within(df: DataFrame, n: int, by: Sequence[str], order) -> DataFrame:
    """Top ``n`` rows per ``by`` group in ``order`` with a 1-based ``rank`` column."""
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= n)


def top_ip_summary(summary: DataFrame, n: int = 30, by: Sequence[str] = ("source",)) -> DataFrame:
    """Summary rows of the ``n`` busiest addresses per group; ties in hits broken by ip ascending."""
    return rank_within(summary, n, by, [F.desc("hits"), F.asc("ip")])


def top_ips(summary: DataFrame, n: int = 50, by: Sequence[str] = ("source",)) -> DataFrame:
    """Keys (``by`` and ``ip``) of the ``n`` busiest addresses per group."""
    return top_ip_summary(summary, n, by).select(*by, "ip")


def hits_per_minute(requests: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Requests per ``by`` keys, ``ip`` and clock ``minute``; empty minutes have no row."""
    return (
        requests.groupBy(*by, "ip", floor_minute(F.col("ts")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("hits_per_min"))
    )


def top_ip_minutes(
    per_minute: DataFrame, summary: DataFrame, n: int = 50, by: Sequence[str] = ("source",)
) -> DataFrame:
    """Per-minute rows of each group's ``n`` busiest addresses (a semi join on the top keys)."""
    return per_minute.join(top_ips(summary, n, by), [*by, "ip"], "left_semi")


def daily_threat_flags(summary: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Summary rows that raise at least one threat flag, judged on the rounded daily values."""
    flags = threat_flags(F.col("rpm"), F.col("pct_4xx"), F.col("pct_5xx"), F.col("cnt_5xx"))
    return (
        summary.withColumn("flags", flags)
        .filter(F.col("flags") != "")
        .select(*by, "ip", "flags", "hits", "rpm", "pct_4xx", "pct_5xx", "cnt_5xx")
    )
