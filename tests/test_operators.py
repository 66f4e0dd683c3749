"""Operators on small hand-built inputs, including malformed rows, repeats and nulls.

All log lines, blocks, summary files and feed rows here are made up for the tests,
including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logwarden.operators import enrich, parse, rollup, summarize

# The last second of the first minute of a month, which is still the month before in UTC.
T = "[01/Mar/2025:00:00:59 +0900]"


def lines_df(spark, values, source="host_20251004_access"):
    rows = [(i + 1, source, i + 1, v, dt.datetime(2025, 10, 4)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id long, source string, line_no long, value string, received_at timestamp")


def test_parse_edge_cases(spark):
    values = [
        f'192.0.2.1 {T} "GET / HTTP/1.1" 200 -',
        f'192.0.2.1 {T} "GET / HTTP/1.1" 200 12.5 0.364',
        f'192.0.2.1 - - {T} "GET / HTTP/1.1" 200 5 "http://r" "UA"',
        f'192.0.2.1 {T} "GET /a b HTTP/1.1" 200 5',
        f'192.0.2.1 {T} "GET /" 200 5',
        f'192.0.2.1 {T} "get / HTTP/1.1" 200 5',
        f'192.0.2.1 {T} "GET / HTTP/1.1" 2000 5',
        "",
        '192.0.2.1 [28/Feb/2025:15:00:59 +0000] "GET / HTTP/1.1" 200 5 17',
        '192.0.2.1 [29/Feb/2025:12:00:00 +0900] "GET / HTTP/1.1" 200 5',
        '192.0.2.1 [01/Mar/2025:00:00:59] "GET / HTTP/1.1" 200 5',
        f'192.0.2.1 {T} "GET /x�y HTTP/1.1" 200 5',
    ]
    lines = lines_df(spark, values)
    rows = {r["record_id"]: r for r in parse.parse_log_lines(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 9, 12]
    assert (rows[1]["bytes"], rows[1]["response_ms"]) == (0, None)
    assert (rows[2]["bytes"], rows[2]["response_ms"]) == (0, 0)
    assert (rows[3]["ip"], rows[3]["response_ms"]) == ("-", None)
    assert (rows[4]["url"], rows[4]["protocol"]) == ("/a", "b HTTP/1.1")
    assert rows[9]["ts"] == dt.datetime(2025, 3, 1, 0, 0, 59) and rows[9]["response_ms"] == 17
    assert rows[12]["url"] == "/xy"
    stats = parse.parse_stats(lines).first()
    assert (stats["total_lines"], stats["parsed"], stats["skipped"], stats["valid"]) == (12, 8, 4, 6)
    rejected = {r["record_id"]: r["reason"] for r in parse.rejected_log_lines(lines).collect()}
    assert rejected == {5: "no_match", 6: "no_match", 7: "no_match", 8: "no_match", 10: "bad_time", 11: "bad_time"}


def test_repeated_records_count_once(spark):
    line = f'192.0.2.1 {T} "GET / HTTP/1.1" 200 5'
    rows = [(1, "s_20251004_x", 1, line, dt.datetime(2025, 10, 4))] * 3 + [(2, "s_20251004_x", 2, line, dt.datetime(2025, 10, 4))]
    lines = spark.createDataFrame(rows, "record_id long, source string, line_no long, value string, received_at timestamp")
    assert parse.parse_log_lines(lines).count() == 2
    assert parse.parse_stats(lines).first()["total_lines"] == 2


def blocks_df(spark, rows):
    return spark.createDataFrame(
        rows, "network string, autonomous_system_number long, autonomous_system_organization string"
    )


def test_nearest_block_lookup(spark):
    blocks = blocks_df(
        spark,
        [
            ("10.0.0.0/8", 1, "A"),
            ("10.1.0.0/16", 2, "B"),
            ("192.0.2.77/24", 3, "C"),
            ("198.51.100.7", 4, "D"),
            ("203.0.113.0/255.255.255.0", 5, "E"),
            ("2001:db8::/32", 6, "V6"),
            ("bad", 7, "X"),
        ],
    )
    bounds = enrich.asn_block_bounds(blocks)
    want = {
        "10.0.0.1": "A",
        "10.1.0.0": "B",
        "10.1.255.255": "B",
        "10.2.0.0": None,
        "192.0.2.0": "C",
        "192.0.2.255": "C",
        "198.51.100.7": "D",
        "203.0.113.9": "E",
        "9.255.255.255": None,
        "198.51.100.8": None,
        "010.0.0.1": None,
        "10.0.0.256": None,
        "2001:db8::1": None,
        "-": None,
    }
    reqs = spark.createDataFrame([(ip,) for ip in want], "ip string")
    got = {r["ip"]: r["org"] for r in enrich.asn_lookup(reqs, bounds).collect()}
    assert got == want
    reasons = {r["ip"]: r["reason"] for r in enrich.unresolved_ip_traffic(reqs, bounds).collect()}
    assert reasons["10.2.0.0"] == "nested_gap"
    assert reasons["9.255.255.255"] == "no_block"
    assert reasons["-"] == "not_address"
    invalid = {r["network"]: r["reason"] for r in enrich.invalid_asn_blocks(blocks).collect()}
    assert invalid == {"2001:db8::/32": "ipv6", "bad": "invalid"}


def brute_force_lookup(blocks, n):
    starts = [b for b in blocks if b[0] <= n]
    if not starts:
        return None
    best = max(b[0] for b in starts)
    ties = [b for b in starts if b[0] == best]
    ties.sort(key=lambda b: (-b[1], b[2] if b[2] is not None else -1))
    winner = min(ties, key=lambda b: (b[1], -(b[2] if b[2] is not None else -1)))
    return winner[2] if n <= winner[1] else None


def test_lookup_matches_brute_force_on_random_nested_blocks(spark):
    rng = random.Random(11)
    rows, raw = [], []
    for k in range(300):
        length = rng.choice([8, 12, 16, 20, 24, 28, 32])
        start = rng.randrange(0, 1 << 32) & ~((1 << (32 - length)) - 1) & 0xFFFFFFFF
        if k % 5 == 0 and raw:
            parent = rng.choice(raw)
            start = rng.randint(parent[0], parent[1]) & ~((1 << (32 - length)) - 1) & 0xFFFFFFFF
        end = start + (1 << (32 - length)) - 1
        asn = None if k % 37 == 0 else k
        raw.append((start, end, asn))
        dotted = ".".join(str((start >> s) & 255) for s in (24, 16, 8, 0))
        rows.append((f"{dotted}/{length}", asn, f"org{k}"))
    bounds = enrich.asn_block_bounds(blocks_df(spark, rows))
    probes = set()
    for s, e, _ in raw:
        probes.update({s, e, e + 1, max(s - 1, 0), (s + e) // 2})
    probes.update(rng.randrange(0, 1 << 32) for _ in range(500))
    probes = sorted(p for p in probes if p < (1 << 32))
    ips = [".".join(str((p >> s) & 255) for s in (24, 16, 8, 0)) for p in probes]
    got = {r["ip"]: r["asn"] for r in enrich.asn_lookup(spark.createDataFrame([(i,) for i in ips], "ip string"), bounds).collect()}
    for ip, p in zip(ips, probes):
        assert got[ip] == brute_force_lookup(raw, p), ip


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "source string, ip string, ts timestamp_ntz, status int")


def test_ip_summary_and_top_lists(spark):
    base = dt.datetime(2025, 10, 4, 0, 0, 0)
    rows = [("s", "a", base + dt.timedelta(seconds=s), st) for s, st in [(13, 200), (27, 404), (59, 503)]]
    rows += [("s", "b", base + dt.timedelta(seconds=20), 200)]
    rows += [("s", "c", base + dt.timedelta(minutes=m), 200) for m in range(4)]
    summary = summarize.ip_summary(requests_df(spark, rows))
    got = {r["ip"]: r for r in summary.collect()}
    assert (got["a"]["hits"], got["a"]["cnt_4xx"], got["a"]["cnt_5xx"], got["a"]["pct_4xx"]) == (3, 1, 1, 33.33)
    assert (got["a"]["dur_min"], got["a"]["rpm"]) == (1.0, 3.0)
    assert (got["c"]["dur_min"], got["c"]["rpm"]) == (3.0, 1.33)
    top = summarize.top_ip_summary(summary, 2).orderBy("rank").collect()
    assert [(r["ip"], r["rank"]) for r in top] == [("c", 1), ("a", 2)]
    minutes = summarize.top_ip_minutes(summarize.hits_per_minute(requests_df(spark, rows)), summary, 1).collect()
    assert sorted((r["ip"], r["hits_per_min"]) for r in minutes) == [("c", 1)] * 4


def summary_lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_weekly_rollup_modes_and_flags(spark):
    files = {
        "ip_summary/2025W01/ip_summary_h_20250101_access.csv": [
            "IP,hits,first_seen,last_seen,cnt_4xx,cnt_5xx,dur_min",
            "a,100,2025-01-01 10:00:00,2025-01-01 10:01:00,80,0,1",
            "b,10,2025-01-01 09:00:00,2025-01-01 09:10:00,0,1,10",
            "",
        ],
        "ip_summary/2025W01/ip_summary_h_20250102_access.csv": [
            "hits,IP,last_seen,first_seen,cnt_4xx,cnt_5xx",
            "20,a,2025-01-02 10:00:30,2025-01-02 10:00:00,4,0",
        ],
    }
    lines = summary_lines_df(spark, files)
    by_mode = {}
    for mode in ("sum", "span"):
        by_mode[mode] = {r["ip"]: r for r in rollup.weekly_report_from_lines(lines, mode).collect()}
    a, b = by_mode["sum"]["a"], by_mode["sum"]["b"]
    assert (a["hits_week"], a["pct_4xx_week"], a["days_active"], a["dur_min_week"], a["rpm_week"]) == (120, 70.0, 2, 2.0, 60.0)
    assert a["flags"] == "HIGH_RPM,SCANNER_LIKE"
    assert (b["pct_5xx_week"], b["rpm_week"], b["flags"]) == (10.0, 1.0, "SERVER_ERROR_FOCUS")
    span_a = by_mode["span"]["a"]
    assert (span_a["dur_min_week"], span_a["rpm_week"], span_a["flags"]) == (1440.5, 0.08, "SCANNER_LIKE")


def test_weekly_zero_cases_and_rejected_week(spark):
    files = {
        "ip_summary/2025W02/ip_summary_h_20250106_access.csv": [
            "IP,hits,first_seen,last_seen,cnt_4xx,cnt_5xx,dur_min",
            "z,0,2025-01-06 10:00:00,2025-01-06 10:00:00,0,0,nan",
            "n,0,2025-01-06 10:00:00,2025-01-06 10:00:00,3,0,1",
        ],
        "ip_summary/2025W02/undated.csv": ["IP,hits,first_seen,last_seen", "u,1,bad,2025-01-06 10:00:00"],
        "ip_summary/2025W03/ip_summary_h_20250113_access.csv": ["IP,hits,first_seen", "x,1,2025-01-13 10:00:00"],
    }
    weekly = rollup.weekly_report_from_lines(summary_lines_df(spark, files), "sum")
    got = {r["ip"]: r for r in weekly.collect()}
    assert set(got) == {"z", "n", "u"}
    assert (got["z"]["pct_4xx_week"], got["z"]["rpm_week"]) == (0.0, 0.0)
    assert got["n"]["pct_4xx_week"] == float("inf") and got["n"]["flags"] == "SCANNER_LIKE"
    assert (got["u"]["days_active"], got["u"]["first_seen_week"], got["u"]["dur_min_week"]) == (0, None, 0.0)
    assert got["u"]["rpm_week"] == float("inf")
    try:
        rollup.weekly_report_from_lines(summary_lines_df(spark, files), "median")
        raise AssertionError("an unknown duration mode must fail")
    except ValueError:
        pass


def test_duplicate_summary_files(spark):
    body = ["IP,hits,first_seen,last_seen", "a,1,2025-01-01 10:00:00,2025-01-01 10:00:00"]
    files = {
        "ip_summary/2025W01/ip_summary_h_20250101_access.csv": body,
        "ip_summary/2025W01/ip_summary_h_20250101_access_v2.csv": [body[0], "", body[1]],
        "ip_summary/2025W01/ip_summary_h_20250102_access.csv": [body[0], "b,1,2025-01-02 10:00:00,2025-01-02 10:00:00"],
    }
    dup = rollup.summary_duplicate_files(summary_lines_df(spark, files)).collect()
    assert [(r["file_name"].rsplit("/", 1)[1], r["copy_of"].rsplit("/", 1)[1], r["data_lines"]) for r in dup] == [
        ("ip_summary_h_20250101_access_v2.csv", "ip_summary_h_20250101_access.csv", 1)
    ]
    assert len(dup) == 1


def test_block_overlaps_match_brute_force(spark):
    rng = random.Random(23)
    rows, nets = [], {}
    for k in range(160):
        length = rng.choice([8, 12, 16, 20, 24, 28, 32])
        if k % 3 == 0 and nets:
            parent_start, parent_end = rng.choice(list(nets.values()))
            base = rng.randint(parent_start, parent_end)
        else:
            base = rng.randrange(0, 1 << 32)
        start = base & ~((1 << (32 - length)) - 1) & 0xFFFFFFFF
        dotted = ".".join(str((start >> s) & 255) for s in (24, 16, 8, 0))
        name = f"{dotted}/{length}"
        nets[name] = (start, start + (1 << (32 - length)) - 1)
        rows.append((name, k, f"org{k}"))
    rows.append(rows[0])
    bounds = enrich.asn_block_bounds(blocks_df(spark, rows))
    got = {(r["outer_network"], r["inner_network"]): (r["nested"], r["gap_addresses"])
           for r in enrich.asn_block_overlaps(bounds).collect()}
    want = {}
    names = sorted(nets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            (a_s, a_e), (b_s, b_e) = nets[a], nets[b]
            if a_s <= b_e and b_s <= a_e:
                outer, inner = sorted([a, b], key=lambda n: (nets[n][0], -nets[n][1], n))
                (o_s, o_e), (i_s, i_e) = nets[outer], nets[inner]
                nested = o_s <= i_s and i_e <= o_e
                want[(outer, inner)] = (nested, max(o_e - i_e, 0) if nested else 0)
    assert got == want


def test_summary_file_check_and_scan(spark):
    files = {
        "ip_summary/2025W01/ip_summary_h_20250101_access.csv": ["IP,hits,first_seen,last_seen,cnt_4xx,cnt_5xx,dur_min", "a,1,,,0,0,1", ""],
        "ip_summary/2025W01/ip_summary_h_20250101_access.csv.bak": ["IP,hits,first_seen,last_seen", "a,1,,"],
        "ip_summary/2025W01/legacy/old_20250102.csv": ["IP,hits,first_seen", "b,2,"],
        "ip_summary/2025W02/ip_summary_h_20250106_access.csv": ['"IP",hits,"first_seen",last_seen,Org', 'c,3,,,"X, Inc."'],
    }
    lines = summary_lines_df(spark, files)
    check = {r["file_name"]: r for r in rollup.summary_file_check(lines).collect()}
    first = check["ip_summary/2025W01/ip_summary_h_20250101_access.csv"]
    assert (first["in_scope"], first["data_lines"], first["missing"], first["has_dur_min"], first["has_counts"]) == (
        True, 1, "", True, True
    )
    assert check["ip_summary/2025W01/ip_summary_h_20250101_access.csv.bak"]["in_scope"] is False
    legacy = check["ip_summary/2025W01/legacy/old_20250102.csv"]
    assert (legacy["in_scope"], legacy["missing"], legacy["week"]) == (False, "last_seen", "2025W01")
    quoted = check["ip_summary/2025W02/ip_summary_h_20250106_access.csv"]
    assert (quoted["missing"], quoted["has_counts"]) == ("", False)
    scan = {(r["week"], r["recursive"], r["file_name"].rsplit("/", 1)[1]) for r in rollup.summary_files_scan(lines).collect()}
    assert scan == {
        ("2025W01", False, "ip_summary_h_20250101_access.csv"),
        ("2025W01", True, "ip_summary_h_20250101_access.csv"),
        ("2025W01", True, "old_20250102.csv"),
        ("2025W02", False, "ip_summary_h_20250106_access.csv"),
        ("2025W02", True, "ip_summary_h_20250106_access.csv"),
    }


def test_requests_of_spaces_match_like_backtracking_quantifiers(spark):
    values = [
        f'192.0.2.1 {T} "GET    " 200 5',
        f'192.0.2.1 {T} "GET a  " 200 5 7',
    ]
    rows = {r["record_id"]: r for r in parse.parse_log_lines(lines_df(spark, values)).collect()}
    assert (rows[1]["url"], rows[1]["protocol"]) == (" ", " ")
    assert (rows[2]["url"], rows[2]["protocol"], rows[2]["response_ms"]) == ("a", " ", 7)


def test_a_line_is_searched_once_for_all_fields(spark):
    # Lines made up for the test, some with control characters, line ends or broken parts.
    good = '1.2.3.4 [06/Jan/2025:10:00:13 +0900] "GET /a b HTTP/1.1" 200 512 7'
    texts = [good, "junk " + good + " tail\nmore", good.replace("/a b", "/a\x1fb"), good.replace("/a b", "/a\nb"), "x\x1fy", "", None, good[:50], good[:-2], good + good]
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    parsed = parse.parse_access_log(lines)
    names = ["ip", "time_text", "method", "url", "protocol"]
    one_by_one = lines.select(*[F.regexp_extract("value", parse.LOG_PATTERN, n + 1) for n in range(5)])
    assert parsed.select(*names).collect() == one_by_one.collect()
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert plan.count("regexp_extract(") == plan.count("ELSE regexp_extract(")
