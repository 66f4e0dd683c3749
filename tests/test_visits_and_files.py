"""Visits, blocklists and whole log files against plain Python; log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
import re

from logwarden.operators import blocklist, visits
from logwarden.plans import daily


def test_a_gap_of_exactly_the_idle_time_keeps_a_visit(spark):
    start = dt.datetime(2025, 1, 6, 23, 50)
    seconds = [0, 5, 5, 1805, 3605, 5406, 5406 + 1801, 9007]
    rows = [("a", start + dt.timedelta(seconds=s), f"/{s % 2}", 200 + s % 300) for s in seconds] + [("-", start, "/", 404)]
    found = visits.ip_sessions(spark.createDataFrame(rows, "ip string, ts timestamp_ntz, url string, status int"))
    at = lambda s: start + dt.timedelta(seconds=s)
    assert sorted(map(tuple, found.collect())) == [
        ("-", at(0), at(0), 1, 1, 1),
        ("a", at(0), at(3605), 5, 2, 0),
        ("a", at(5406), at(5406), 1, 1, 0),
        ("a", at(7207), at(9007), 2, 1, 0),
    ]


def test_visits_equal_a_walk_over_sorted_requests(spark):
    random.seed(4)
    start = dt.datetime(2025, 1, 6)
    rows = [
        (random.choice("aaab"), start + dt.timedelta(seconds=random.randrange(500_000)), f"/{random.randrange(9)}", random.choice([200, 404, 500]))
        for _ in range(900)
    ]
    expected = []
    for ip, ts, url, status in sorted(rows):
        if not expected or expected[-1][0] != ip or ts - expected[-1][2] > dt.timedelta(minutes=30):
            expected.append([ip, ts, ts, 0, set(), 0])
        visit = expected[-1]
        visit[2], visit[3], visit[5] = ts, visit[3] + 1, visit[5] + (status >= 400)
        visit[4].add(url)
    found = visits.ip_sessions(spark.createDataFrame(rows, "ip string, ts timestamp_ntz, url string, status int")).collect()
    assert sorted(map(tuple, found)) == [(ip, a, b, n, len(urls), errors) for ip, a, b, n, urls, errors in expected]


def test_blocklist_equals_collapsed_addresses(spark):
    random.seed(5)
    weeks = {"2025W01": [], "2025W02": [], "2025W03": list(range(0x0A00FF00, 0x0A030001))}
    for week in ("2025W01", "2025W02"):
        for _ in range(60):
            first = random.choice([0, 2**32 - 300, random.randrange(2**32 - 300)])
            weeks[week] += range(first, first + random.choice([1, 2, 3, 64, 299]))
    numbers = [(week, n) for week, ns in weeks.items() for n in set(ns)]
    rows = [(week, str(ipaddress.ip_address(n)), 3) for week, n in numbers]
    rows += [("2025W01", ip, 9) for ip in ("-", "::1", "010.0.0.1", "134.54.***.***", None)]
    found = blocklist.covering_networks(spark.createDataFrame(rows, "week string, ip string, hits bigint")).collect()
    expected = {
        (week, str(net), net.num_addresses, 3 * net.num_addresses)
        for week, ns in weeks.items()
        for net in ipaddress.collapse_addresses(ipaddress.ip_address(n) for n in set(ns))
    }
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_log_files_give_requests_and_line_counts(spark, scratch_dir):
    line = '1.2.3.4 [06/Jan/2025:10:00:13 +0900] "GET /a�b HTTP/1.1" 200 5 0.18'.encode()
    bad_time = line.replace(b"06/Jan", b"31/Feb")
    contents = {"x/a.log": line + b"\r\n" + b"junk\n" + line.replace(b"1.2", b"1\xff.2") + b"\n" + bad_time, "x/empty.log": b""}
    files = spark.createDataFrame(list(contents.items()), "file_name string, content binary")
    rows = daily.run_log_files(files, scratch_dir + "/out").orderBy("line_no").collect()
    assert [(r.file_name, r.source, r.line_no, r.ip, r.url, r.response_ms) for r in rows] == [
        ("x/a.log", "a", n, "1.2.3.4", "/a�b", 0) for n in (1, 3)
    ]
    stats = spark.read.parquet(scratch_dir + "/out/file_stats").orderBy("file_name").collect()
    assert [tuple(r) for r in stats] == [("x/a.log", 4, 3, 1), ("x/empty.log", 0, 0, 0)]


def test_backtest_equals_a_look_at_every_address(spark):
    random.seed(6)
    address = lambda n: str(ipaddress.ip_address(0x0A000000 + n))
    weeks = ["2024W52", "2025W01", "2025W02", "2025W04"]
    following = dict(zip(weeks, ["2025W01", "2025W02", "2025W03", "2025W05"]))
    weekly = [(w, following[w], address(n), random.choice(["", "", "HIGH_RPM"]), 1) for w in weeks for n in range(64) if random.random() < 0.8]
    traffic = [(w, ip, random.randrange(1, 9), 1) for w, _, ip, _, _ in weekly]
    weekly.append(("2024W52", "2025W01", "-", "HIGH_RPM", 1))
    expected = set()
    for week in weeks[:2]:
        networks = ipaddress.collapse_addresses(ipaddress.ip_address(ip) for w, _, ip, flags, _ in weekly if w == week and flags and ip != "-")
        for network in networks:
            seen = [(ip, n) for w, ip, n, _ in traffic if w == following[week] and ipaddress.ip_address(ip) in network]
            again = {ip for w, _, ip, flags, _ in weekly if w == following[week] and flags}
            expected.add((following[week], str(network), sum(n for _, n in seen), len(seen), len(seen), sum(ip in again for ip, _ in seen)))
    found = blocklist.backtest(
        spark.createDataFrame(weekly, "week string, next_week string, ip string, flags string, hits bigint"),
        spark.createDataFrame(traffic, "week string, ip string, requests bigint, ok bigint"),
    ).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
