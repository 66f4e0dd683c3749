"""Spark queries against independent DuckDB statements of the same results over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from logwarden.plans import daily
from logwarden.plans.sql import ORACLE_QUERIES, load

SPARK_QUERIES = {
    "parse_log_lines": daily.parse_log_lines,
    "parse_stats": daily.parse_stats,
    "daily_ip_summary": daily.daily_ip_summary,
    "top_ip_summary": daily.top_ip_summary,
    "hits_per_minute": daily.hits_per_minute,
    "daily_threat_flags": daily.daily_threat_flags,
    "asn_block_bounds": daily.asn_block_bounds,
    "asn_lookup": daily.asn_lookup,
    "enriched_requests": daily.enriched_requests,
    "domestic_split_stats": daily.domestic_split_stats,
    "domestic_org_tags": daily.domestic_org_tags,
}
TABLES = ("access_lines", "asn_blocks", "abuse_reports", "summary_lines")


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, 9)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_duckdb(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    rel = con.sql(load(name))
    columns = rel.columns
    expected = rows_of(rel.fetchall())
    got_df = SPARK_QUERIES[name](spark, tables_dir)
    assert sorted(got_df.columns) == sorted(columns)
    got = rows_of(got_df.select(*columns).collect())
    assert len(got) == len(expected)
    assert got == expected
