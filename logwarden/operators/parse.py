"""Parsing raw access-log lines into typed requests.

The line format is ``ip [time] "METHOD url protocol" status bytes [response]``,
searched anywhere in the line.  It is not the Common Log Format: in
``1.2.3.4 - - [..]`` the client captured is ``-``.  All work is native Spark
expressions (``regexp_extract`` and arithmetic), evaluated inside the scan stage
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.numeric import decimal_or_null, integer_or_zero
from logwarden.functions.text import drop_replacement_chars
from logwarden.functions.timefmt import DEFAULT_TZ, log_time_utc, utc_to_local

# Groups: ip, time, method, url, protocol, status, bytes, response time.  (?U) gives
# \s and \S their Unicode meaning.  Quantifiers are possessive (++) wherever giving
# characters back could never lead to another match, which saves backtracking; the
# white space around the lazy URL group stays backtracking so a request of spaces
# matches as it does with ordinary quantifiers.
LOG_PATTERN = r'(?U)(\S++)\s++\[([^\]]++)\]\s++"([A-Z]++)\s+([^"]+?)\s+([^"]++)"\s++(\d{3})\s++(\S++)(?:\s++(\S++))?'

REQUEST_COLUMNS = (
    "record_id",
    "source",
    "line_no",
    "ip",
    "ts",
    "method",
    "url",
    "protocol",
    "status",
    "bytes",
    "response_ms",
)


GROUPS = range(1, 9)

_SEPARATOR = "\x1f"


def _all_groups(text: Column, pattern: str) -> Column:
    """The pattern's groups, joined by separators, from one search; all are empty without a match."""
    whole = rf"\A(?:(?s:.)*?(?:{pattern})(?s:.)*+|(?s:.)*+)"
    return F.split(F.regexp_replace(text, whole, _SEPARATOR.join(f"${i}" for i in GROUPS)), _SEPARATOR)


def _group(groups: Column, text: Column, idx: int, pattern: str) -> Column:
    """One group; searched for again if a group of this line holds a separator itself."""
    return F.when(F.size(groups) == len(GROUPS), F.get(groups, F.lit(idx - 1))).otherwise(F.regexp_extract(text, pattern, idx))


def parse_access_log(
    lines: DataFrame, pattern: str = LOG_PATTERN, tz: str = DEFAULT_TZ, drop_marks: bool = True
) -> DataFrame:
    """Adds the parsed fields to every line.

    Added columns: ``matched`` (the cleaned line contains the format), ``ip``,
    ``time_text``, ``method``, ``url``, ``protocol``, ``status``, ``bytes``,
    ``response_ms``, ``ts_utc`` (the instant as UTC wall clock), ``ts`` (the
    wall clock in ``tz``) and ``valid`` (matched with a valid time).  Catalyst
    drops the regular-expression groups a query does not use.  Fields of unmatched lines are empty or null and
    ``ts`` is null for them.  U+FFFD marks are removed before matching, unless ``drop_marks`` is False
    because undecodable bytes have gone already.  Each
    step is its own projection, so the pattern is searched for once per line, whatever the number of fields.
    """
    clean = lines.withColumn("_clean", drop_replacement_chars(F.col("value")) if drop_marks else F.col("value"))
    c = F.col("_clean")
    found = clean.withColumn("_groups", _all_groups(c, pattern))
    groups = found.withColumns({f"_g{i}": _group(F.col("_groups"), c, i, pattern) for i in GROUPS})
    # The time group can never be empty in a match, so it tells whether the line matched.
    numbers = groups.withColumns({"matched": F.col("_g2") != "", "_resp": decimal_or_null(F.col("_g8"))})
    resp = F.col("_resp")
    typed = numbers.withColumns(
        {
            "ip": F.col("_g1"),
            "time_text": F.col("_g2"),
            "method": F.col("_g3"),
            "url": F.col("_g4"),
            "protocol": F.col("_g5"),
            "status": F.col("_g6").try_cast("int"),
            "bytes": integer_or_zero(F.col("_g7")),
            "response_ms": F.when(~F.isnan(resp) & (F.abs(resp) < 9.2e18), resp.cast("bigint")),
            "ts_utc": log_time_utc(F.col("_g2")),
        }
    )
    # The partition id is non-deterministic and ``valid`` refers to it (it is always >= 0), so a
    # filter on ``valid`` cannot be pushed below this projection and parse lines and times again.
    with_ts = typed.withColumns({"ts": utc_to_local(F.col("ts_utc"), tz), "_part": F.spark_partition_id()})
    flagged = with_ts.withColumn("valid", F.col("matched") & F.col("ts").isNotNull() & (F.col("_part") >= 0))
    return flagged.drop("_clean", "_groups", "_resp", "_part", *[f"_g{i}" for i in GROUPS])


def parsed_requests(
    lines: DataFrame,
    columns=REQUEST_COLUMNS[1:],
    pattern: str = LOG_PATTERN,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Valid requests with ``record_id`` and the given ``columns``, one row per record.

    Lines are parsed where they are read, and re-delivered copies are removed
    afterwards with a ``distinct`` over ``record_id`` and the requested columns.
    Copies are exact, so this equals de-duplicating first; but the shuffle now
    carries only the columns a query needs instead of the raw line text, it is a
    hash aggregate with map-side pre-aggregation, and rows spread by a hash of
    the whole key, so a heavy client causes no skew.
    """
    parsed = parse_access_log(lines, pattern, tz)
    wanted = [c for c in columns if c != "record_id"]
    return parsed.filter(F.col("valid")).select("record_id", *wanted).distinct()


def parse_log_lines(lines: DataFrame, pattern: str = LOG_PATTERN, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed requests: one row per record whose line matches the format and has a valid time."""
    return parsed_requests(lines, REQUEST_COLUMNS, pattern, tz).select(*REQUEST_COLUMNS)


def parse_log_lines_with_instant(lines: DataFrame, pattern: str = LOG_PATTERN, tz: str = DEFAULT_TZ) -> DataFrame:
    """As :func:`parse_log_lines`, keeping ``ts_utc`` and ``received_at`` for lateness checks."""
    return parsed_requests(lines, (*REQUEST_COLUMNS, "ts_utc", "received_at"), pattern, tz)


def line_outcomes(lines: DataFrame, pattern: str = LOG_PATTERN, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per record with ``source``, ``matched`` and ``valid`` flags."""
    parsed = parse_access_log(lines, pattern, tz)
    return parsed.select("record_id", "source", "matched", "valid").distinct()


def parse_stats(lines: DataFrame, pattern: str = LOG_PATTERN, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per source: total_lines, parsed (matching the format), skipped and valid."""
    outcomes = line_outcomes(lines, pattern, tz)
    stats = outcomes.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("matched")).alias("parsed"),
        F.count_if(F.col("valid")).alias("valid"),
    )
    return stats.select(
        "source",
        "total_lines",
        "parsed",
        (F.col("total_lines") - F.col("parsed")).alias("skipped"),
        "valid",
    )


def rejected_log_lines(lines: DataFrame, pattern: str = LOG_PATTERN, tz: str = DEFAULT_TZ) -> DataFrame:
    """Lines that give no request, with ``reason`` ``no_match`` or ``bad_time``; value kept as stored."""
    parsed = parse_access_log(lines, pattern, tz)
    return parsed.filter(~F.col("valid")).select(
        "record_id",
        "source",
        "line_no",
        "value",
        F.when(~F.col("matched"), F.lit("no_match")).otherwise(F.lit("bad_time")).alias("reason"),
    ).distinct()
