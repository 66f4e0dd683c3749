"""Stored results read back as written, reruns that leave nothing stale, and single cells that must not stop a job.

All addresses, lines and cells are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from logwarden.functions.ip import is_ipv4, with_network_bounds
from logwarden.functions.text import csv_fields
from logwarden.functions.timefmt import log_name_date
from logwarden.operators import approx, rollup
from logwarden.plans import daily

SUMMARY = (
    "week string, source string, ip string, hits bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "cnt_4xx bigint, cnt_5xx bigint, pct_4xx double, pct_5xx double, dur_min double, rpm double"
)


def test_second_report_ranks_its_own_sources_only(spark, scratch_dir):
    schema = "record_id bigint, source string, line_no bigint, value string, received_at timestamp"
    blocks = spark.createDataFrame(
        [("198.51.100.0/24", 64500, "Example Net")],
        "network string, autonomous_system_number bigint, autonomous_system_organization string",
    )
    for run, source in enumerate(("one_20250131_access", "two_20250201_access")):
        line = '198.51.100.7 [01/Feb/2025:00:00:00 +0900] "GET /x HTTP/1.1" 200 1 1'
        lines = spark.createDataFrame([(run, source, 1, line, datetime.datetime(2025, 2, 1))], schema)
        daily.run_daily_report(spark, lines, blocks, f"{scratch_dir}/r{run}", f"{scratch_dir}/s", week="2025W05")
    top = spark.read.parquet(f"{scratch_dir}/r1/2025W05/*/ip_summary_top30")
    assert [r.source for r in top.collect()] == ["two_20250201_access"]


def test_long_quoted_field(spark):
    line = f'1,"{"x" * 20000}""y",2'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert fields == ["1", "x" * 20000 + '"y', "2"]


def test_trailing_newline_is_no_address(spark):
    table = spark.createDataFrame([("10.0.0.0/8\n",), ("10.0.0.0\n",), ("10.0.0.0/8",)], "network string")
    assert [r.ip_start for r in with_network_bounds(table).collect()] == [None, None, 10 << 24]
    assert table.filter(is_ipv4(F.col("network"))).count() == 0


def test_huge_duration_does_not_stop_the_roll_up(spark):
    at = datetime.datetime(2025, 1, 31)
    rows = [("w", "s", ip, 1, at, at, 0, 0, 0.0, 0.0, d, 0.0) for ip, d in (("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2))]
    table = spark.createDataFrame(rows, SUMMARY).withColumn("file_date", F.to_date("first_seen"))
    found = {r.ip: r.dur_min_week for r in rollup.weekly_rollup(table).collect()}
    assert found["a"] == pytest.approx(1e30) and found["b"] == 0.3


def test_folder_without_summary_files_is_an_error(spark):
    lines = spark.createDataFrame([("ip_summary/2025W01/notes.txt", 1, "x")], "file_name string, line_no bigint, line string")
    with pytest.raises(FileNotFoundError):
        rollup.summary_files_scan(lines)


def test_estimates_are_exact_while_small_and_close_when_large(spark):
    rows = spark.range(60000).select(
        F.when(F.col("id") < 50, "few").otherwise("many").alias("ip"), F.col("id").cast("string").alias("url")
    )
    found = {r.ip: r.est_urls for r in approx.approx_distinct_urls_by_ip(rows.union(rows)).collect()}
    assert found["few"] == 50 and found["many"] == pytest.approx(59950, rel=0.03)


def test_missing_addresses_of_summaries_read_nan(spark):
    texts = ["hits,IP,first_seen,last_seen", "3,,2025-01-01 23:59:00,", '4,"",,', "5"]
    rows = [("ip_summary/2025W01/ip_summary_a_20250101_access.csv", n, line) for n, line in enumerate(texts, 1)]
    found = rollup.daily_summary_rows(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert sorted((r.ip, r.hits) for r in found.collect()) == [("nan", 3), ("nan", 4), ("nan", 5)]


def test_date_of_log_names(spark):
    names = ["web_20250106_access", "web_20250106_access2", "web7_20250106_access", "web_20250230_access", "web", None]
    table = spark.createDataFrame([(n,) for n in names], "name string")
    day = datetime.date(2025, 1, 6)
    assert [r[0] for r in table.select(log_name_date(F.col("name"))).collect()] == [day, day, day, None, None, None]
