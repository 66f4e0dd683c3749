"""Daily per-IP summary files and their weekly roll-up with threat flags.

Summary files arrive as raw CSV text lines (``file_name``, ``line_no``, ``line``).
Each file is read by its own header: the header row of every file is turned
into column positions, joined back to the file's data lines by ``file_name``,
and each field is picked by position.  Files with different column orders,
missing optional columns or extra columns therefore read correctly in one
distributed pass, without one Spark read per header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.numeric import decimal_or_null, ratio, round2, truncated_or_zero
from logwarden.functions.rules import (
    HIGH_RPM_THRESHOLD,
    SCANNER_PCT_4XX,
    SERVER_ERROR_COUNT_5XX,
    SERVER_ERROR_PCT_5XX,
    threat_flags,
)
from logwarden.functions.text import base_name, csv_fields
from logwarden.functions.timefmt import date_from_digits, parse_wall_clock, span_minutes

REQUIRED_COLUMNS = ("IP", "hits", "first_seen", "last_seen")
DURATION_MODES = ("sum", "span")

# ip_summary/<week>/<name>.csv, directly inside the week folder.
IN_SCOPE_PATTERN = r"^ip_summary/([^/]+)/[^/]+\.csv$"
WEEK_FOLDER_PATTERN = r"^ip_summary/([^/]+)/"

WEEKLY_COLUMNS = (
    "ip",
    "hits_week",
    "cnt_4xx_week",
    "cnt_5xx_week",
    "pct_4xx_week",
    "pct_5xx_week",
    "first_seen_week",
    "last_seen_week",
    "days_active",
    "dur_min_week",
    "rpm_week",
)


def check_duration_mode(dur_mode: str) -> None:
    if dur_mode not in DURATION_MODES:
        raise ValueError(f"dur_mode must be one of {DURATION_MODES}, got {dur_mode!r}")


def summary_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its header fields, scope, week folder and column positions.

    Positions are 1-based indexes into the CSV fields, 0 when the header lacks the name.
    """
    files = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"),
    )
    header = csv_fields(F.coalesce(F.col("header_line"), F.lit("")))
    with_header = files.withColumn("header", F.when(F.col("header_line").isNotNull(), header))
    pos = {
        "pos_ip": "IP",
        "pos_hits": "hits",
        "pos_first": "first_seen",
        "pos_last": "last_seen",
        "pos_c4": "cnt_4xx",
        "pos_c5": "cnt_5xx",
        "pos_dur": "dur_min",
    }
    positions = {k: F.coalesce(F.array_position(F.col("header"), v), F.lit(0)).cast("int") for k, v in pos.items()}
    missing = F.concat_ws(
        ",", *[F.when(F.col(k) == 0, F.lit(v)) for k, v in pos.items() if v in REQUIRED_COLUMNS]
    )
    out = with_header.withColumns(positions)
    return out.withColumns(
        {
            "week": F.regexp_extract(F.col("file_name"), WEEK_FOLDER_PATTERN, 1),
            "in_scope": F.coalesce(F.col("file_name").rlike(IN_SCOPE_PATTERN), F.lit(False)),
            "missing": missing,
            "file_date": date_from_digits(base_name(F.col("file_name"))),
        }
    ).withColumn("rejected", F.col("missing") != "")


def summary_file_check(lines: DataFrame) -> DataFrame:
    """Per file: week, scope, data line count, missing required columns, optional columns and date."""
    files = summary_file_headers(lines)
    return files.select(
        "file_name",
        F.when(F.col("week") != "", F.col("week")).alias("week"),
        "in_scope",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        "missing",
        (F.col("pos_dur") > 0).alias("has_dur_min"),
        ((F.col("pos_c4") > 0) & (F.col("pos_c5") > 0)).alias("has_counts"),
        "file_date",
    )


def daily_summary_rows(lines: DataFrame) -> DataFrame:
    """Normalised data rows of the in-scope, accepted summary files.

    A missing address is the text ``nan``.  Counts are truncated numbers, 0 when empty, not numeric, ``nan`` or absent;
    times read ``yyyy-MM-dd HH:mm:ss`` else null; ``dur_min`` is the stored value
    (1 when not numeric) or, without that column, the observed span; both are
    raised to at least 1.  ``file_date`` comes from the digits of the file name.
    """
    files = summary_file_headers(lines).filter(F.col("in_scope") & ~F.col("rejected"))
    keys = files.select("file_name", "week", "file_date", "pos_ip", "pos_hits", "pos_first", "pos_last", "pos_c4",
                        "pos_c5", "pos_dur")
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select("file_name", "line_no", "line")
    joined = data.join(keys, "file_name").withColumn("_f", csv_fields(F.col("line")))

    def field(pos: str):
        return F.when(F.col(pos) > 0, F.try_element_at(F.col("_f"), F.col(pos)))

    raw = joined.select(
        "week",
        "file_name",
        "line_no",
        F.coalesce(F.nullif(field("pos_ip"), F.lit("")), F.lit("nan")).alias("ip"),
        truncated_or_zero(field("pos_hits")).alias("hits"),
        truncated_or_zero(field("pos_c4")).alias("cnt_4xx"),
        truncated_or_zero(field("pos_c5")).alias("cnt_5xx"),
        parse_wall_clock(field("pos_first")).alias("first_seen"),
        parse_wall_clock(field("pos_last")).alias("last_seen"),
        (F.col("pos_dur") > 0).alias("_has_dur"),
        decimal_or_null(field("pos_dur")).alias("_dur"),
        "file_date",
    )
    stored = F.greatest(F.coalesce(F.col("_dur"), F.lit(1.0)), F.lit(1.0))
    derived = span_minutes(F.col("first_seen"), F.col("last_seen"))
    return raw.withColumn("dur_min", F.when(F.col("_has_dur"), stored).otherwise(derived)).select(
        "week",
        "file_name",
        "line_no",
        "ip",
        "hits",
        "cnt_4xx",
        "cnt_5xx",
        "first_seen",
        "last_seen",
        "dur_min",
        "file_date",
    )


def rejected_weeks(lines: DataFrame) -> DataFrame:
    """Week folders holding at least one in-scope file that lacks a required column."""
    files = summary_file_headers(lines)
    return files.filter(F.col("in_scope") & F.col("rejected")).select("week").distinct()


def _duration_sum(minutes: Column) -> Column:
    """Sum of durations, 0 when all are null.

    Summed as decimals, so that the total does not depend on the order of rows; durations too
    large for that are summed as doubles.
    """
    exact = minutes.try_cast("decimal(38,18)")
    fits = F.count(exact) == F.count(minutes)
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(minutes), F.lit(0.0))


def weekly_rollup(daily: DataFrame, by: Sequence[str] = ("week",), dur_mode: str = "sum") -> DataFrame:
    """Per ``by`` keys and ``ip``: summed counts, first/last sighting, active days, duration and rates.

    ``dur_mode='sum'`` adds the daily durations (0 when all are null);
    ``'span'`` takes the minutes from first to last sighting, at least 1.
    Percentages are ``round2((100 * count) / hits)`` with ``0/0 = 0`` and
    ``n/0 = inf``; ``rpm_week`` is ``round2(hits / duration)`` with ``n/0 = inf``
    and ``0/0`` null.  Every row counts, re-run copies included.
    """
    check_duration_mode(dur_mode)
    totals = daily.groupBy(*by, "ip").agg(
        F.sum("hits").alias("hits_week"),
        F.sum("cnt_4xx").alias("cnt_4xx_week"),
        F.sum("cnt_5xx").alias("cnt_5xx_week"),
        F.min("first_seen").alias("first_seen_week"),
        F.max("last_seen").alias("last_seen_week"),
        F.count_distinct("file_date").alias("days_active"),
        _duration_sum(F.col("dur_min")).alias("_dur_sum"),
    )
    if dur_mode == "sum":
        dur = F.col("_dur_sum")
    else:
        dur = span_minutes(F.col("first_seen_week"), F.col("last_seen_week"))
    with_dur = totals.withColumn("dur_min_week", dur.cast("double"))
    rates = with_dur.withColumns(
        {
            "pct_4xx_week": round2(ratio(100 * F.col("cnt_4xx_week"), F.col("hits_week"), zero_over_zero=0.0)),
            "pct_5xx_week": round2(ratio(100 * F.col("cnt_5xx_week"), F.col("hits_week"), zero_over_zero=0.0)),
            "rpm_week": round2(ratio(F.col("hits_week"), F.col("dur_min_week"))),
        }
    )
    return rates.select(*by, *WEEKLY_COLUMNS)


def flag_threats(
    weekly: DataFrame,
    rpm_th: float = HIGH_RPM_THRESHOLD,
    p4_th: float = SCANNER_PCT_4XX,
    p5_th: float = SERVER_ERROR_PCT_5XX,
    c5_cnt: int = SERVER_ERROR_COUNT_5XX,
) -> DataFrame:
    """Adds ``flags``: HIGH_RPM, SCANNER_LIKE, SERVER_ERROR_FOCUS, comma-joined in that order."""
    return weekly.withColumn(
        "flags",
        threat_flags(
            F.col("rpm_week"), F.col("pct_4xx_week"), F.col("pct_5xx_week"), F.col("cnt_5xx_week"),
            rpm_th, p4_th, p5_th, c5_cnt,
        ),
    )


def weekly_report_from_lines(lines: DataFrame, dur_mode: str = "sum") -> DataFrame:
    """Weekly flagged roll-up per week folder; weeks with a rejected in-scope file give no rows."""
    check_duration_mode(dur_mode)
    daily = daily_summary_rows(lines)
    weekly = flag_threats(weekly_rollup(daily, ("week",), dur_mode))
    return weekly.join(rejected_weeks(lines), "week", "left_anti")


def _non_empty_ordinals(lines: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Non-empty lines with their 1-based ordinal among the non-empty lines of their file.

    A distributed prefix sum: line numbers are cut into chunks, empty lines are
    counted per chunk, and each line's ordinal is its line number minus the empty
    lines before it, so no task ever holds more than one chunk of a file.
    """
    tagged = lines.withColumns(
        {"_chunk": F.floor((F.col("line_no") - 1) / chunk), "_empty": (F.col("line") == "").cast("int")}
    )
    per_chunk = tagged.groupBy("file_name", "_chunk").agg(F.sum("_empty").alias("_chunk_empty"))
    before = per_chunk.withColumn(
        "_empty_before_chunk",
        F.coalesce(
            F.sum("_chunk_empty").over(
                Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_chunk_empty")
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    counted = tagged.withColumn("_empty_upto", F.sum("_empty").over(in_chunk)).join(before, ["file_name", "_chunk"])
    return counted.filter(F.col("_empty") == 0).select(
        "file_name",
        "line_no",
        "line",
        (F.col("line_no") - F.col("_empty_upto") - F.col("_empty_before_chunk")).alias("ordinal"),
    )


def summary_duplicate_files(lines: DataFrame) -> DataFrame:
    """In-scope files whose non-empty lines equal, in order, those of a file with a smaller name.

    Each file gets a fingerprint: its non-empty line count plus two independent
    sums of hashes of (ordinal, line).  The sums are order-independent aggregates
    of position-tagged lines, so they are computed with partial aggregation and
    never collect a file's lines in one place.
    """
    in_scope = lines.filter(F.col("file_name").rlike(IN_SCOPE_PATTERN))
    ordinals = _non_empty_ordinals(in_scope)
    prints = ordinals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.sum(F.xxhash64(F.col("ordinal"), F.col("line")).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(F.col("line"), F.col("ordinal")).cast("decimal(38,0)")).alias("h2"),
    )
    group = Window.partitionBy("n_lines", "h1", "h2")
    with_first = prints.withColumn("copy_of", F.min("file_name").over(group))
    return with_first.filter(F.col("file_name") != F.col("copy_of")).select(
        "file_name",
        "copy_of",
        F.regexp_extract(F.col("file_name"), WEEK_FOLDER_PATTERN, 1).alias("week"),
        "data_lines",
    )


def glob_to_regex(pattern: str) -> str:
    """Translates a file-name glob (``*``, ``?``, ``[...]``) into an anchored regular expression.

    ``*`` and ``?`` never match ``/``.
    """
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 2)
            if j == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : j]
                neg = body.startswith("!")
                body = body[1:] if neg else body
                out.append("[" + ("^" if neg else "") + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + c if not c.isalnum() else c)
        i += 1
    return "^" + "".join(out) + "$"


def summary_files_scan(lines: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """For every week folder ``ip_summary/<week>``, the files a flat and a recursive scan select.

    A week folder whose flat scan selects no file is an error.
    """
    name = F.col("file_name")
    files = lines.select("file_name").distinct().withColumns(
        {
            "week": F.regexp_extract(name, WEEK_FOLDER_PATTERN, 1),
            "_direct": ~F.regexp_extract(name, r"^ip_summary/[^/]+/(.*)$", 1).contains("/"),
            "_named": base_name(name).rlike(glob_to_regex(pattern)),
        }
    )
    files = files.filter(F.col("week") != "")
    chosen = files.groupBy("week").agg(F.count_if(F.col("_direct") & F.col("_named")).alias("chosen"))
    empty = chosen.filter(F.col("chosen") == 0).select("week").first()
    if empty is not None or chosen.isEmpty():
        raise FileNotFoundError(f"no summary file in {'ip_summary' if empty is None else empty.week} matches {pattern}")
    deep = files.filter("_named").select("week", F.lit(True).alias("recursive"), "file_name")
    flat = files.filter("_named and _direct").select("week", F.lit(False).alias("recursive"), "file_name")
    return flat.unionByName(deep)


def summary_cells(lines: DataFrame) -> DataFrame:
    """Data lines of in-scope summary files with an ``IP`` column: ``file_name``, ``line_no`` and ``cells`` (text by column name)."""
    files = summary_file_headers(lines).filter(F.col("in_scope") & (F.col("pos_ip") > 0)).select("file_name", "header")
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select("file_name", "line_no", "line")
    named = data.join(files, "file_name").withColumn("_f", csv_fields(F.col("line")))
    cells = F.transform(
        F.array_distinct("header"),
        lambda name: F.struct(name, F.try_element_at(F.col("_f"), F.array_position("header", name).cast("int"))),
    )
    return named.select("file_name", "line_no", F.map_from_entries(cells).alias("cells"))
