"""Streaming jobs fed in several runs, shuffled, with records delivered again in later files.

Their final tables must equal the batch queries over the same input.
"""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from logwarden.operators import parse, summarize
from logwarden.sources import tables
from logwarden.streaming import requests as rs


def land_in_chunks(df, folder: str, chunks: int, seed: int, spark):
    """Writes ``df`` as ``chunks`` Parquet files in shuffled order, repeating some rows in later chunks."""
    rng = random.Random(seed)
    rows = df.collect()
    rng.shuffle(rows)
    extra = rng.sample(rows, max(1, len(rows) // 50))
    parts = [rows[i::chunks] for i in range(chunks)]
    parts[-1] = parts[-1] + extra
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_in_runs(spark, landing: str, chunk_paths, make_stream, writer, checkpoint: str):
    """Moves chunks into the landing folder one run at a time and runs the stream to completion each time."""
    os.makedirs(landing, exist_ok=True)
    for path in chunk_paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))
        rs.run_until_caught_up(make_stream(), writer, checkpoint)


def same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    left = sorted(tuple(r) for r in a.select(*cols).collect())
    right = sorted(tuple(r) for r in b.select(*cols).collect())
    return left == right


def test_request_streams_match_batch(spark, small_tables, scratch_dir):
    lines = tables.access_lines(spark, small_tables)
    chunk_paths = land_in_chunks(lines, os.path.join(scratch_dir, "chunks"), 3, 5, spark)
    landing = os.path.join(scratch_dir, "landing")

    def stream():
        return rs.distinct_record_stream(rs.read_line_stream(spark, landing, "*.parquet", max_files=1))

    out = os.path.join(scratch_dir, "out")
    run_in_runs(spark, landing, chunk_paths, stream, rs.parse_to_table_writer(out), os.path.join(out, "_ck1"))
    got = rs.read_output(spark, out, "requests", rs.REQUEST_SCHEMA)
    assert same_rows(got, parse.parse_log_lines(lines))
    quarantine = rs.read_output(spark, out, "quarantine", rs.REJECTED_SCHEMA)
    assert same_rows(quarantine, parse.rejected_log_lines(lines))

    landing2 = os.path.join(scratch_dir, "landing2")
    out2 = os.path.join(scratch_dir, "out2")

    def stream2():
        return rs.distinct_record_stream(rs.read_line_stream(spark, landing2, "*.parquet", max_files=1))

    run_in_runs(spark, landing2, chunk_paths, stream2, rs.minute_counts_writer(out2, alert_threshold=20),
                os.path.join(out2, "_ck"))
    parsed = parse.parse_log_lines_with_instant(lines)
    delay = F.timestamp_diff("MICROSECOND", F.col("ts_utc"), rs.instant_to_utc_ntz(F.col("received_at")))
    on_time = parsed.filter(delay <= 48 * 3600 * 1_000_000)
    want = summarize.hits_per_minute(on_time, ()).withColumnRenamed("hits_per_min", "hits")
    assert same_rows(rs.minute_counts_result(spark, out2), want)
    assert rs.too_late_total(spark, out2) == parsed.count() - on_time.count()
    assert same_rows(rs.alerts_result(spark, out2), want.filter(F.col("hits") >= 20))

    landing3 = os.path.join(scratch_dir, "landing3")
    out3 = os.path.join(scratch_dir, "out3")

    def stream3():
        return rs.distinct_record_stream(rs.read_line_stream(spark, landing3, "*.parquet", max_files=1))

    run_in_runs(spark, landing3, chunk_paths, stream3, rs.day_summary_writer(out3), os.path.join(out3, "_ck"))
    requests = parse.parse_log_lines(lines)
    want_days = requests.groupBy(F.to_date("ts").alias("day"), "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_if(F.col("status").between(400, 499)).alias("cnt_4xx"),
        F.count_if(F.col("status").between(500, 599)).alias("cnt_5xx"),
    )
    assert same_rows(rs.day_summary_result(spark, out3), want_days)
