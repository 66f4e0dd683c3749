"""A per-address history table maintained by merging daily summaries into it.

The table is stored as numbered versions under one root.  A merge reads the
latest committed version, skips sources already recorded in its ledger, folds
the new sources' per-address summaries into the history, and writes the next
version; the ledger is written last and marks the version as committed.  A
merge that stops part-way leaves an uncommitted version that the next merge
simply rewrites, so a restart neither loses nor repeats a source.

Distinct day counts are not additive, so the version also keeps the distinct
(ip, day) pairs; the distinct source count is additive because every source
is merged exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timefmt import log_name_date

HISTORY_SCHEMA = "ip string, first_seen timestamp_ntz, last_seen timestamp_ntz, hits bigint, sources bigint"
DAYS_SCHEMA = "ip string, day date"
LEDGER_SCHEMA = "source string"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers whose ledger was written completely."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    versions = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/ledger/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def read_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """The latest committed (history, days, ledger, version); empty tables and version 0 when none."""
    versions = committed_versions(spark, root)
    if not versions:
        empty = spark.createDataFrame
        return empty([], HISTORY_SCHEMA), empty([], DAYS_SCHEMA), empty([], LEDGER_SCHEMA), 0
    v = versions[-1]
    path = _version_path(root, v)
    return (
        spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/history"),
        spark.read.schema(DAYS_SCHEMA).parquet(f"{path}/days"),
        spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/ledger"),
        v,
    )


def merge_daily_summaries(spark: SparkSession, root: str, summary: DataFrame) -> int:
    """Merges per-(source, ip) daily summaries into the history at ``root``; returns the new version.

    ``summary`` needs ``source, ip, hits, first_seen, last_seen``.  Sources already
    in the ledger are ignored, so merging the same source again changes nothing.
    """
    history, days, ledger, version = read_history(spark, root)
    fresh = summary.join(ledger, "source", "left_anti")
    if fresh.limit(1).count() == 0:
        return version
    per_ip = fresh.groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("hits").alias("hits"),
        F.count_distinct("source").alias("sources"),
    )
    merged = history.unionByName(per_ip).groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("sources").cast("bigint").alias("sources"),
    )
    new_days = fresh.select("ip", log_name_date(F.col("source")).alias("day")).filter(F.col("day").isNotNull())
    all_days = days.unionByName(new_days).distinct()
    new_ledger = ledger.unionByName(fresh.select("source").distinct()).distinct()
    target = _version_path(root, version + 1)
    merged.write.mode("overwrite").parquet(f"{target}/history")
    all_days.write.mode("overwrite").parquet(f"{target}/days")
    new_ledger.write.mode("overwrite").parquet(f"{target}/ledger")
    return version + 1


def history_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed history: per ip, first and last sighting, hits, active days and sources."""
    history, days, _, _ = read_history(spark, root)
    day_counts = days.groupBy("ip").agg(F.count(F.lit(1)).alias("days_active"))
    return history.join(day_counts, "ip", "left").select(
        "ip",
        "first_seen",
        "last_seen",
        "hits",
        F.coalesce(F.col("days_active"), F.lit(0)).cast("bigint").alias("days_active"),
        "sources",
    )
