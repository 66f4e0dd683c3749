"""Streaming jobs over collector-delivered log lines.

Every job reads the lines as a file stream, drops re-delivered records with
streaming de-duplication on ``record_id`` (kept in the state store, so a copy
arriving in a later batch or a later run is still recognised), parses them
with the batch parser, and hands each micro-batch to a writer.  Writers put a
batch's output under ``.../batch=<id>``; a batch replayed after a failure
overwrites its own folder, and the checkpoint makes a restarted run continue
after the last committed batch, so nothing is lost or counted twice.

No watermark is used: the results must not depend on arrival order, so state
is never evicted early.  It is kept on disk by RocksDB unless the session names
another store in ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timefmt import floor_minute, instant_to_utc_ntz
from logwarden.operators import parse
from logwarden.sources.tables import ACCESS_LINES_SCHEMA

DEFAULT_MAX_DELAY_HOURS = 48
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT_THRESHOLD = 60

BatchWriter = Callable[[DataFrame, int], None]


def read_line_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None):
    """A stream of raw log lines from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, writer: BatchWriter, checkpoint: str) -> None:
    """Processes everything available now, then stops; a later call resumes from the checkpoint."""
    settings = stream.sparkSession.conf
    unset = settings.get(STATE_STORE_KEY, None) is None
    if unset:
        settings.set(STATE_STORE_KEY, DISK_STATE_STORE)
    try:
        # A query copies the settings when it starts.
        query = (
            stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if unset:
            settings.unset(STATE_STORE_KEY)
    query.awaitTermination()


def distinct_record_stream(lines: DataFrame) -> DataFrame:
    """Each record once across batches and runs (streaming de-duplication on ``record_id``)."""
    return lines.dropDuplicates(["record_id"])


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id}"


def _write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, name, batch_id))


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batches written so far under ``root/name`` (empty when none)."""
    path = f"{root.rstrip('/')}/{name}"
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])


def _on_time(parsed: DataFrame, max_delay_hours: int) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("ts_utc"), instant_to_utc_ntz(F.col("received_at")))
    return parsed.withColumn("_on_time", delay <= max_delay_hours * 3600 * 1_000_000)


REQUEST_SCHEMA = (
    "record_id bigint, source string, line_no bigint, ip string, ts timestamp_ntz, method string, url string, "
    "protocol string, status int, bytes bigint, response_ms bigint"
)
REJECTED_SCHEMA = "record_id bigint, source string, line_no bigint, value string, reason string"


def parse_to_table_writer(out_root: str) -> BatchWriter:
    """Appends valid requests to ``requests`` and rejected lines to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_access_log(batch).withColumn("_valid", F.col("matched") & F.col("ts").isNotNull())
        _write_batch(parsed.filter(F.col("_valid")).select(*parse.REQUEST_COLUMNS), out_root, "requests", batch_id)
        rejected = parsed.filter(~F.col("_valid")).select(
            "record_id",
            "source",
            "line_no",
            "value",
            F.when(~F.col("matched"), F.lit("no_match")).otherwise(F.lit("bad_time")).alias("reason"),
        )
        _write_batch(rejected, out_root, "quarantine", batch_id)

    return write


MINUTE_COUNT_SCHEMA = "ip string, minute timestamp_ntz, hits bigint"
LATE_SCHEMA = "too_late bigint"


def minute_counts_writer(out_root: str, max_delay_hours: int = DEFAULT_MAX_DELAY_HOURS,
                         alert_threshold: int | None = None) -> BatchWriter:
    """Appends per-(ip, minute) counts of on-time requests; too-late requests go to a side count.

    With ``alert_threshold``, also appends one alert per (ip, minute) whose running
    count first reaches the threshold; minutes already alerted are never alerted again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = _on_time(parse.parse_access_log(batch.select("record_id", "source", "line_no", "value",
                                                              "received_at")), max_delay_hours)
        valid = parsed.filter(F.col("matched") & F.col("ts").isNotNull())
        counts = (
            valid.filter(F.col("_on_time"))
            .groupBy("ip", floor_minute(F.col("ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("hits"))
        )
        _write_batch(counts, out_root, "counts", batch_id)
        late = valid.agg(F.count_if(~F.col("_on_time")).alias("too_late"))
        _write_batch(late, out_root, "late", batch_id)
        if alert_threshold is None:
            return
        spark = batch.sparkSession
        touched = read_output(spark, out_root, "counts", MINUTE_COUNT_SCHEMA + ", batch int").filter(
            F.col("batch") == batch_id
        ).select("ip", "minute")
        so_far = read_output(spark, out_root, "counts", MINUTE_COUNT_SCHEMA + ", batch int").filter(
            F.col("batch") <= batch_id
        )
        totals = so_far.join(touched, ["ip", "minute"], "left_semi").groupBy("ip", "minute").agg(
            F.sum("hits").alias("hits")
        )
        earlier_alerts = read_output(spark, out_root, "alerts", "ip string, minute timestamp_ntz, batch int").filter(
            F.col("batch") < batch_id
        )
        new_alerts = (
            totals.filter(F.col("hits") >= alert_threshold)
            .join(earlier_alerts, ["ip", "minute"], "left_anti")
            .select("ip", "minute")
        )
        _write_batch(new_alerts, out_root, "alerts", batch_id)

    return write


def minute_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Final per-(ip, minute) counts: the sum of every batch's counts."""
    counts = read_output(spark, out_root, "counts", MINUTE_COUNT_SCHEMA)
    return counts.groupBy("ip", "minute").agg(F.sum("hits").cast("bigint").alias("hits"))


def too_late_total(spark: SparkSession, out_root: str) -> int:
    row = read_output(spark, out_root, "late", LATE_SCHEMA).agg(F.sum("too_late")).first()
    return int(row[0] or 0)


def alerts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per alert with the final count of its minute."""
    alerts = read_output(spark, out_root, "alerts", "ip string, minute timestamp_ntz")
    return alerts.join(minute_counts_result(spark, out_root), ["ip", "minute"]).select("ip", "minute", "hits")


DAY_SUMMARY_SCHEMA = (
    "day date, ip string, hits bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, cnt_4xx bigint, "
    "cnt_5xx bigint"
)


def _day_partials(valid: DataFrame) -> DataFrame:
    s = F.col("status")
    return valid.groupBy(F.to_date("ts").alias("day"), "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_if(F.coalesce(s.between(400, 499), F.lit(False))).alias("cnt_4xx"),
        F.count_if(F.coalesce(s.between(500, 599), F.lit(False))).alias("cnt_5xx"),
    )


def _merge_day_summaries(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "ip").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("cnt_4xx").cast("bigint").alias("cnt_4xx"),
        F.sum("cnt_5xx").cast("bigint").alias("cnt_5xx"),
    )


def day_summary_writer(out_root: str) -> BatchWriter:
    """Merges each batch into the stored per-(day, ip) summary.

    The batch's partial aggregates are stored under its batch id, then the
    summary partitions of the days the batch touched are rebuilt from all
    partials of those days and replaced (dynamic partition overwrite).  A
    replayed batch rewrites the same partials, so the merge never double counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_access_log(batch.select("record_id", "source", "line_no", "value"))
        partials = _day_partials(parsed.filter(F.col("matched") & F.col("ts").isNotNull()))
        _write_batch(partials, out_root, "partials", batch_id)
        spark = batch.sparkSession
        all_parts = read_output(spark, out_root, "partials", DAY_SUMMARY_SCHEMA + ", batch int").filter(
            F.col("batch") <= batch_id
        )
        days = all_parts.filter(F.col("batch") == batch_id).select("day").distinct()
        merged = _merge_day_summaries(all_parts.join(days, "day", "left_semi"))
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{out_root.rstrip('/')}/summary")
        )

    return write


def day_summary_result(spark: SparkSession, out_root: str) -> DataFrame:
    summary = read_output(spark, out_root, "summary", DAY_SUMMARY_SCHEMA)
    return summary.select("day", "ip", "hits", "first_seen", "last_seen", "cnt_4xx", "cnt_5xx")


LISTED_SCHEMA = "ip string, hits bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def listed_traffic_writer(out_root: str, feed_keys: DataFrame) -> BatchWriter:
    """Appends per-ip partials of valid requests whose lower-cased address is a feed key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_access_log(batch.select("record_id", "source", "line_no", "value"))
        valid = parsed.filter(F.col("matched") & F.col("ts").isNotNull())
        listed = valid.withColumn("key_ip", F.lower(F.col("ip"))).join(feed_keys, "key_ip", "left_semi")
        partials = listed.groupBy("ip").agg(
            F.count(F.lit(1)).alias("hits"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
        )
        _write_batch(partials, out_root, "listed", batch_id)

    return write


def listed_traffic_result(spark: SparkSession, out_root: str, feed_scores: DataFrame) -> DataFrame:
    parts = read_output(spark, out_root, "listed", LISTED_SCHEMA)
    per_ip = parts.groupBy("ip").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        per_ip.withColumn("key_ip", F.lower(F.col("ip")))
        .join(feed_scores, "key_ip", "left")
        .select("ip", "hits", "first_seen", "last_seen", "max_score")
    )
