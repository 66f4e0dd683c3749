"""Sketch error bounds against exact answers, the history upsert, the model's quality bound and plan shapes."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from logwarden.operators import approx, enrich, history, parse, summarize
from logwarden.plans import daily
from logwarden.sources import tables


def test_distinct_estimates_within_bounds(spark, medium_tables):
    requests = daily.requests(spark, medium_tables, ("source", "ts", "ip", "url"))
    est = approx.approx_distinct_urls_by_ip(requests).join(
        requests.groupBy("ip").agg(F.count_distinct("url").alias("exact")), "ip"
    )
    assert est.filter(F.abs(F.col("est_urls") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    daily_est = approx.approx_daily_distinct_ips(requests)
    exact_source = requests.groupBy(F.col("source").alias("name")).agg(F.count_distinct("ip").alias("exact"))
    joined = daily_est.filter(F.col("scope") == "source").join(exact_source, "name")
    assert joined.filter(F.abs(F.col("est_ips") - F.col("exact")) > 0.02 * F.col("exact")).count() == 0


def test_quantiles_have_bounded_rank_error(spark, medium_tables):
    requests = daily.requests(spark, medium_tables, ("source", "response_ms"))
    q = approx.approx_response_time_quantiles(requests)
    ranked = requests.filter(F.col("response_ms").isNotNull()).join(q, "source")
    counts = ranked.groupBy("source", "n").agg(
        *[F.count_if(F.col("response_ms") <= F.col(p)).alias(f"le_{p}") for p in ("p50", "p90", "p99")],
        *[F.count_if(F.col("response_ms") >= F.col(p)).alias(f"ge_{p}") for p in ("p50", "p90", "p99")],
    ).collect()
    for row in counts:
        for p, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[f"le_{p}"] >= (quantile - 0.01) * row["n"]
            assert row[f"ge_{p}"] >= (1 - quantile - 0.01) * row["n"]


def test_heavy_hitters_are_exactly_the_one_percent_clients(spark, medium_tables):
    requests = daily.requests(spark, medium_tables, ("ts", "ip"))
    got = {(r["day"], r["ip"]) for r in approx.heavy_hitter_ips(requests, 0.01).collect()}
    per = requests.groupBy(F.to_date("ts").alias("day"), "ip").count()
    totals = per.groupBy("day").agg(F.sum("count").alias("total"))
    want = {(r["day"], r["ip"]) for r in per.join(totals, "day").filter(F.col("count") >= 0.01 * F.col("total")).collect()}
    assert got == want


def test_history_merge_is_idempotent_and_resumes(spark, small_tables, scratch_dir):
    root = os.path.join(scratch_dir, "history")
    summary = summarize.ip_summary(daily.requests(spark, small_tables, daily.SUMMARY_INPUT), ("source",)).cache()
    sources = sorted(r[0] for r in summary.select("source").distinct().collect())
    half = sources[: len(sources) // 2]
    v1 = history.merge_daily_summaries(spark, root, summary.filter(F.col("source").isin(half)))
    assert history.merge_daily_summaries(spark, root, summary.filter(F.col("source").isin(half))) == v1
    # A merge that stopped before writing its ledger leaves an uncommitted version behind.
    summary.limit(1).write.parquet(os.path.join(root, f"v={v1 + 1}", "history"))
    assert history.committed_versions(spark, root) == [v1]
    history.merge_daily_summaries(spark, root, summary)
    got = history.history_table(spark, root)
    want = summary.groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("hits").alias("hits"),
        F.count_distinct(F.regexp_extract("source", r"_(\d{8})_", 1)).alias("days_active"),
        F.count_distinct("source").alias("sources"),
    )
    cols = want.columns
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_plans_keep_work_distributed(spark, small_tables):
    enriched = daily.enriched_requests(spark, small_tables)
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan
    top = daily.top_ip_summary(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top
    summary_plan = daily.daily_ip_summary(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in summary_plan and "BatchEvalPython" not in summary_plan
    scan = parse.parsed_requests(tables.access_lines(spark, small_tables), ("ip",))
    assert "url" not in scan.columns
    assert enrich.BROADCAST_MAX_ROWS > 0
