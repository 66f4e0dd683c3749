"""What clients did: visits, and what scanning addresses found."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.rules import FLAG_NAMES
from logwarden.functions.timefmt import epoch_ntz
from logwarden.operators.summarize import daily_threat_flags, ip_summary
from logwarden.session import cut_lineage

IDLE_MINUTES = 30


def ip_sessions(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """One row per visit of an address: its times, requests, distinct URLs and errors.

    A request more than ``idle_minutes`` after the one before it starts a new visit.  Requests are
    first summed up per address, URL and slice of time as long as the idle time.  No visit can end
    within such a slice, so visits follow from the first and last time of each slice, and an address
    that sends a large share of all requests is a few rows by then.
    """
    seconds = F.timestamp_diff("SECOND", epoch_ntz(), F.col("ts"))
    pages = cut_lineage(
        requests.groupBy("ip", "url", F.floor(seconds / (60 * idle_minutes)).alias("slice")).agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count("*").alias("requests"),
            F.count_if(F.col("status").between(400, 599)).alias("errors"),
        )
    )
    slices = pages.groupBy("ip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("ip").orderBy("slice")
    idle = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_time), F.col("first"))
    begins = F.coalesce(idle > idle_minutes * 60_000_000, F.lit(True))
    starts = slices.withColumn("start", F.when(begins, F.col("first"))).select(
        "ip", "slice", F.last("start", ignorenulls=True).over(by_time).alias("session_start")
    )
    per_url = (
        pages.join(starts, ["ip", "slice"])
        .groupBy("ip", "session_start", "url")
        .agg(F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    )
    return per_url.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.count("*").alias("distinct_urls"),
        F.sum("errors").alias("errors"),
    )


def scanner_successes(requests: DataFrame) -> DataFrame:
    """The URLs that answered scanning addresses with success, per log file, address and URL."""
    scanning = daily_threat_flags(ip_summary(requests)).filter(F.array_contains(F.split("flags", ","), FLAG_NAMES[1]))
    found = requests.filter(F.col("status").between(200, 299)).join(scanning, ["source", "ip"], "left_semi")
    return found.groupBy("source", "ip", "url").agg(
        F.count("*").alias("hits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sum("bytes").alias("bytes"),
    )
