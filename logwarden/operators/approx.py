"""Sketch-based estimates: distinct counts (theta sketches), quantiles (Greenwald-Khanna) and heavy hitters.

Each estimate is a native Spark aggregate whose per-group state is a sketch of bounded size,
merged across tasks, so the cost per group does not grow with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the most hashes a theta sketch keeps: 2^14 keep the error near 1%, 2^16 near 0.5%.
ENTRIES_LOG2 = 14
DAILY_ENTRIES_LOG2 = 16

# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def distinct_estimate(item: str, entries_log2: int = ENTRIES_LOG2) -> Column:
    """Aggregate estimating the distinct values of ``item``.

    A theta sketch holds the hashes themselves until it is full, so it stays small and
    exact for small groups and is merged across tasks.
    """
    sketch = F.theta_sketch_agg(F.col(item), entries_log2)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_distinct_ips_by_asn(enriched: DataFrame) -> DataFrame:
    """Per (asn, org): exact request count and estimated distinct client addresses."""
    return enriched.groupBy("asn", "org").agg(
        F.count(F.lit(1)).alias("requests"), distinct_estimate("ip").alias("est_ips")
    )


def approx_response_time_quantiles(
    requests: DataFrame, accuracy: int = QUANTILE_ACCURACY, quantiles=(0.5, 0.9, 0.99)
) -> DataFrame:
    """Per source with response times: their count and estimated p50, p90 and p99 (values from the data)."""
    q = F.percentile_approx("response_ms", list(quantiles), accuracy)
    agg = (
        requests.filter(F.col("response_ms").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        "source",
        "n",
        F.col("_q").getItem(0).cast("bigint").alias("p50"),
        F.col("_q").getItem(1).cast("bigint").alias("p90"),
        F.col("_q").getItem(2).cast("bigint").alias("p99"),
    )


def heavy_hitter_ips(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Per Seoul day, the clients sending at least ``share`` of the day's requests.

    Per-(day, client) counts are computed with map-side partial aggregation, so
    each task forwards one partial count per client and day; the counts are
    exact, which satisfies any error bound on the estimate.
    """
    day = F.to_date("ts").alias("day")
    per_ip = requests.groupBy(day, "ip").agg(F.count(F.lit(1)).alias("hits"))
    totals = per_ip.groupBy("day").agg(F.sum("hits").alias("total"))
    return (
        per_ip.join(totals, "day")
        .filter(F.col("hits") >= F.lit(share) * F.col("total"))
        .select("day", "ip", F.col("hits").cast("double").alias("est_hits"), "total")
    )


def approx_distinct_urls_by_ip(requests: DataFrame) -> DataFrame:
    """Per client: exact hits and estimated distinct URLs."""
    return requests.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"), distinct_estimate("url").alias("est_urls"))


def approx_daily_distinct_ips(requests: DataFrame) -> DataFrame:
    """Estimated distinct clients per source (scope ``source``) and per Seoul day (scope ``day``)."""
    names = {"source": F.col("source"), "day": F.date_format(F.to_date("ts"), "yyyy-MM-dd")}
    both = None
    for scope, name in names.items():
        found = requests.groupBy(F.lit(scope).alias("scope"), name.alias("name")).agg(
            F.count(F.lit(1)).alias("requests"), distinct_estimate("ip", DAILY_ENTRIES_LOG2).alias("est_ips")
        )
        both = found if both is None else both.unionByName(found)
    return both
