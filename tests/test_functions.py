"""Column rules checked against Python's standard library and NumPy on generated inputs."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import numpy as np
from pyspark.sql import functions as F

from logwarden.functions import (
    csv_fields,
    date_from_digits,
    ipv4_to_long,
    is_domestic,
    iso_week_label,
    log_time_utc,
    round2,
    strip_text,
    utc_to_local,
    with_ipv6_flag,
    with_network_bounds,
)
from logwarden.functions.timefmt import log_name_date


def python_bounds(text):
    try:
        net = ipaddress.ip_network(text, strict=False)
    except ValueError:
        return None
    if isinstance(net, ipaddress.IPv4Network):
        return int(net.network_address), int(net.broadcast_address)
    return None


def random_network(rng: random.Random) -> str:
    addr = ".".join(str(rng.randint(0, 255)) for _ in range(4))
    kind = rng.randint(0, 6)
    if kind == 0:
        return addr
    if kind == 1:
        return f"{addr}/{rng.randint(0, 32)}"
    if kind == 2:
        length = rng.randint(0, 32)
        mask = (0xFFFFFFFF << (32 - length)) & 0xFFFFFFFF
        return f"{addr}/{ipaddress.IPv4Address(mask)}"
    if kind == 3:
        length = rng.randint(0, 32)
        host = (1 << (32 - length)) - 1
        return f"{addr}/{ipaddress.IPv4Address(host)}"
    if kind == 4:
        return f"{addr}/{rng.choice(['33', '255.0.255.0', '', 'x', '0.0.0.1'])}"
    if kind == 5:
        return rng.choice(["bad", "", "999.1.2.0/24", "01.2.3.4/8", "1.2.3", "1.2.3.4/24/1", " 1.2.3.4"])
    return rng.choice(["2001:db8::/32", "::1", "2001:DB8:0:0:0:0:0:1/128", "::ffff:1.2.3.4"])


def test_network_bounds_match_ipaddress(spark):
    rng = random.Random(7)
    nets = [random_network(rng) for _ in range(600)]
    df = spark.createDataFrame([(n,) for n in nets], "network string")
    got = {r["network"]: r for r in with_network_bounds(df).collect()}
    for n in nets:
        want = python_bounds(n)
        row = got[n]
        if want is None:
            assert row["ip_start"] is None, n
        else:
            assert (row["ip_start"], row["ip_end"]) == want, n


def test_ipv6_flag(spark):
    cases = {
        "2001:db8::/48": True,
        "2001:DB8:5cdc::/48": True,
        "::1": True,
        "::ffff:1.2.3.4": True,
        "1:2:3:4:5:6:7:8": True,
        "1:2:3:4:5:6:7:8:9": False,
        "2001:db8::/129": False,
        "bad": False,
        "": False,
        "1.2.3.4/33": False,
        "12345::": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "network string")
    got = {r["network"]: r["is_ipv6"] for r in with_ipv6_flag(df).collect()}
    assert got == cases


def test_ipv4_to_long(spark):
    cases = ["10.0.0.1", "255.255.255.255", "010.0.0.1", "10.0.0.256", "2001:db8::1", "-", "134.54.***.***", None]
    df = spark.createDataFrame([(c,) for c in cases], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [167772161, 4294967295, None, None, None, None, None, None]


def test_round2_matches_numpy(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 500) / rng.randint(1, 400) * 100 for _ in range(400)]
    values += [3.125, 1.015, 0.5, 2.675, 14.375, 100 * (23 / 160), 100 * 23 / 160]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    want = [float(np.round(v, 2)) for v in values]
    assert got == want


def test_daily_and_weekly_percentage_orders_differ(spark):
    df = spark.createDataFrame([(23, 160)], "c long, h long")
    row = df.select(
        round2(100.0 * (F.col("c") / F.col("h"))).alias("daily"),
        round2((100 * F.col("c")) / F.col("h")).alias("weekly"),
    ).first()
    assert (row["daily"], row["weekly"]) == (14.37, 14.38)


def test_log_time_to_seoul_under_any_session_zone(spark):
    texts = [
        "04/Oct/2025:00:00:13 +0900",
        "03/Oct/2025:15:00:13 +0000",
        "31/Feb/2025:00:00:13 +0900",
        "04/Oct/2025:00:00:13",
        "04/oct/2025:00:00:13 -0130",
        "04/Oct/2025:00:00:60 +0900",
        "99/Xxx/2024:00:00:00 +0000",
    ]
    want = [
        dt.datetime(2025, 10, 4, 0, 0, 13),
        dt.datetime(2025, 10, 4, 0, 0, 13),
        None,
        None,
        dt.datetime(2025, 10, 4, 10, 30, 13),
        None,
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(utc_to_local(log_time_utc(F.col("t")))).collect()]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_iso_week_and_file_dates(spark):
    df = spark.createDataFrame(
        [("ip_summary_20250101_access",), ("ip_summary_20250101_access_v2",), ("no_date",), ("x_20241229",),
         ("x_16770921",), ("x_16770922",), ("x_22620411",), ("x_22620412",)],
        "name string",
    )
    rows = df.select(date_from_digits(F.col("name")).alias("d")).collect()
    assert [r["d"] for r in rows] == [
        dt.date(2025, 1, 1), None, None, dt.date(2024, 12, 29), None, dt.date(1677, 9, 22), dt.date(2262, 4, 11), None
    ]
    weeks = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 15),), (dt.date(2021, 1, 3),)], "d date")
    assert [r[0] for r in weeks.select(iso_week_label(F.col("d"))).collect()] == ["2025W01", "2025W03", "2020W53"]


def test_domestic_keywords_match_substrings(spark):
    orgs = ["Korea Telecom", "Alaska Example Net", "Belgacom", "Example Cloud, Inc.", None, "sk broadband", "KORNET"]
    df = spark.createDataFrame([(o,) for o in orgs], "org string")
    got = [r[0] for r in df.select(is_domestic(F.col("org"))).collect()]
    assert got == [True, True, True, False, False, True, True]


def test_strip_and_csv_fields(spark):
    df = spark.createDataFrame([(" \t 192.0.2.1  ",), ('a,"b,c",,"say ""hi""",',), (",x",)], "s string")
    rows = df.select(strip_text(F.col("s")).alias("t"), csv_fields(F.col("s")).alias("f")).collect()
    assert rows[0]["t"] == "192.0.2.1"
    assert rows[1]["f"] == ["a", "b,c", "", 'say "hi"', ""]
    assert rows[2]["f"] == ["", "x"]


def test_log_dates_read_the_name_once(spark):
    assert str(log_name_date(F.col("name"))).count("regexp_extract") == 1
    names = ["a_16770921_x", "a_16770922_x", "a_22620411_x", "a_22620412_x", "a_20250230_x", "a_2025_x", "2025-01-06", None]
    found = spark.createDataFrame([(n,) for n in names], "name string").select(log_name_date(F.col("name"))).collect()
    assert [r[0] for r in found] == [None, dt.date(1677, 9, 22), dt.date(2262, 4, 11), None, None, None, None, None]
