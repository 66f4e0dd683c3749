"""Approximate distinct counts, quantiles and heavy hitters over the whole log.

The distinct estimates read their input in several branches (sketch, small-group
recount, totals), so the projected requests are checkpointed once first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import approx
from logwarden.plans import daily
from logwarden.session import cut_lineage


def approx_distinct_ips_by_asn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per autonomous system."""
    return approx.approx_distinct_ips_by_asn(cut_lineage(daily.enriched(spark, tables_dir, ("ip",))))


def approx_response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile response time per log file."""
    return approx.approx_response_time_quantiles(daily.requests(spark, tables_dir, ("source", "response_ms")))


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, client addresses sending at least 1% of the day's requests."""
    return approx.heavy_hitter_ips(daily.requests(spark, tables_dir, ("ts", "ip")), 0.01)


def approx_distinct_urls_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per client address."""
    return approx.approx_distinct_urls_by_ip(cut_lineage(daily.requests(spark, tables_dir, ("ip", "url"))))


def approx_daily_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per log file and per day."""
    return approx.approx_daily_distinct_ips(cut_lineage(daily.requests(spark, tables_dir, ("source", "ts", "ip"))))
