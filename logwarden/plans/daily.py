"""Daily analysis: parse each log file, resolve ASNs, split domestic traffic and summarise.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the
stored ``access_lines`` and ``asn_blocks`` tables.  A log file is a ``source``;
rows sharing a ``record_id`` are one delivered line.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.rules import DOMESTIC_KEYWORDS, is_domestic
from logwarden.functions.timefmt import DEFAULT_TZ
from logwarden.operators import enrich, parse, summarize
from logwarden.session import cut_lineage, run_folder
from logwarden.sources import sinks, tables
from logwarden.sources.files import file_lines


SUMMARY_INPUT = ("source", "ip", "ts", "status")


def requests(spark: SparkSession, tables_dir: str, columns=parse.REQUEST_COLUMNS) -> DataFrame:
    """Valid requests, one row per record, with ``record_id`` and ``columns`` only."""
    return parse.parsed_requests(tables.access_lines(spark, tables_dir), columns)


def block_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.asn_block_bounds(tables.asn_blocks(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str, columns=parse.REQUEST_COLUMNS) -> DataFrame:
    return enrich.enrich_requests(requests(spark, tables_dir, columns), block_bounds(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests: lines matching the log format with a valid time, one per record."""
    return requests(spark, tables_dir).select(*parse.REQUEST_COLUMNS)


def parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: all lines, lines matching the format, lines skipped and valid requests."""
    return parse.parse_stats(tables.access_lines(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the lines giving no request, with reason ``no_match`` or ``bad_time``, in a new quarantine table."""
    rejected = parse.rejected_log_lines(tables.access_lines(spark, tables_dir))
    paths = sinks.write_tables({"quarantine": rejected}, run_folder(spark, "rejected_log_lines"))
    return sinks.read_table(spark, paths["quarantine"])


def run_log_files(files: DataFrame, out_root: str) -> DataFrame:
    """Parses whole log files (``file_name``, ``content``) and returns their valid requests.

    Every parsed line is stored in ``out_root/lines``, and ``out_root/file_stats`` counts the total,
    parsed and skipped lines of every file, empty files included.
    """
    fields = [c for c in parse.REQUEST_COLUMNS if c != "record_id"]
    parsed = parse.parse_access_log(file_lines(files), drop_marks=False).select("file_name", *fields, "matched", "valid")
    path = sinks.write_tables({"lines": parsed}, out_root)["lines"]
    parsed = sinks.read_table(files.sparkSession, path)
    counts = parsed.groupBy("file_name").agg(F.count("*").alias("total"), F.count_if("matched").alias("parsed"))
    total, found = (F.coalesce(name, F.lit(0)) for name in ("total", "parsed"))
    stats = files.select("file_name").join(counts, "file_name", "left").select(
        "file_name", total.alias("total_lines"), found.alias("parsed"), (total - found).alias("skipped")
    )
    sinks.write_tables({"file_stats": stats}, out_root)
    return parsed.filter("valid").select("file_name", *fields)


def raw_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests of whole log files as they land, with line counts per file in a new run folder."""
    return run_log_files(tables.log_files(spark, tables_dir), run_folder(spark, "raw_log_files"))


def enriched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request with the ASN and organisation of its client address."""
    return enriched(spark, tables_dir)


def non_domestic_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests whose organisation is not a domestic ISP (unknown included)."""
    return enriched(spark, tables_dir).filter(~is_domestic(F.col("org")))


def domestic_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests whose organisation names a domestic ISP keyword."""
    return enriched(spark, tables_dir).filter(is_domestic(F.col("org")))


def domestic_split_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: valid requests before the domestic filter, after it and domestic only."""
    return enrich.domestic_split_stats(enriched(spark, tables_dir, ("source", "ip")))


def daily_ip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file and client address: hits, times, error counts and shares, minutes and rate."""
    return summarize.ip_summary(requests(spark, tables_dir, SUMMARY_INPUT))


def top_ip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, the summary rows of the 30 busiest client addresses, ranked."""
    return summarize.top_ip_summary(daily_ip_summary(spark, tables_dir), 30)


def hits_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per log file, client address and clock minute."""
    return summarize.hits_per_minute(requests(spark, tables_dir, ("source", "ip", "ts")))


def top_ip_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, the per-minute counts of the 50 busiest client addresses."""
    reqs = requests(spark, tables_dir, SUMMARY_INPUT)
    return summarize.top_ip_minutes(summarize.hits_per_minute(reqs), summarize.ip_summary(reqs), 50)


def asn_block_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid IPv4 blocks of the ASN table with their first and last address as numbers."""
    return block_bounds(spark, tables_dir)


def invalid_asn_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASN table rows that are not usable IPv4 blocks, with the reason."""
    return enrich.invalid_asn_blocks(tables.asn_blocks(spark, tables_dir))


def asn_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct client address resolved by the nearest block starting at or below it."""
    return enrich.asn_lookup(requests(spark, tables_dir, ("ip",)), block_bounds(spark, tables_dir))


def unresolved_ip_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic of client addresses without an ASN and why the lookup failed."""
    return enrich.unresolved_ip_traffic(requests(spark, tables_dir, ("ip",)), block_bounds(spark, tables_dir))


def domestic_org_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organisation of the ASN table tagged domestic ISP or not."""
    return enrich.domestic_org_tags(tables.asn_blocks(spark, tables_dir))


def asn_block_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of overlapping ASN blocks and the addresses the nearest-block rule loses."""
    return enrich.asn_block_overlaps(block_bounds(spark, tables_dir))


def non_domestic_ip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file, per-address summary over non-domestic traffic only."""
    return summarize.ip_summary(non_domestic_requests(spark, tables_dir))


def daily_threat_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file summary rows raising a threat flag, for same-day triage."""
    return summarize.daily_threat_flags(daily_ip_summary(spark, tables_dir))


def current_week_label() -> str:
    """ISO week of today's date, written like ``2025W03``."""
    year, week, _ = datetime.date.today().isocalendar()
    return f"{year}W{week:02d}"


def run_daily_report(
    spark: SparkSession,
    lines: DataFrame,
    blocks: DataFrame,
    report_root: str,
    summary_root: str,
    week: str | None = None,
    tz: str = DEFAULT_TZ,
    keywords: Sequence[str] = DOMESTIC_KEYWORDS,
    top_summary: int = 30,
    top_minutes: int = 50,
) -> DataFrame:
    """The daily analysis job over any number of log files (``source`` values).

    Writes, under a new run folder ``report_root/<week>/run=<id>`` so that an
    earlier report is never overwritten: ``before_filter``, ``after_filter`` and
    ``only_domestic`` (enriched requests, partitioned by source),
    ``ip_summary_top30``, ``per_min_top50`` (ordered by ip and minute) and
    ``rejected_lines``.  The full per-IP summary goes to ``summary_root`` as CSV
    under ``week=<label>/source=<file>``, replacing those partitions on rerun.

    Returns one row per source with line and request counts.  A source with no
    line matching the log format has failed and gives no row.
    """
    week = week or current_week_label()
    run_root = f"{report_root.rstrip('/')}/{week}/run={uuid.uuid4().hex}"
    # Parsed once where the lines are read; the three outputs below each remove
    # re-delivered copies with a distinct over only the columns they keep.
    # The text of a line is only kept if it gives no request.
    text = F.when(~F.col("valid"), F.col("value")).alias("value")
    parsed = parse.parse_access_log(lines, tz=tz).select(*parse.REQUEST_COLUMNS, text, "matched", "valid")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        line_stats = (
            parsed.select("record_id", "source", "matched")
            .distinct()
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(F.col("matched")).alias("parsed"))
        )
        sinks.write_tables({"line_stats": line_stats}, run_root)
        rejected = (
            parsed.filter(~F.col("valid"))
            .select(
                "record_id",
                "source",
                "line_no",
                "value",
                F.when(~F.col("matched"), F.lit("no_match")).otherwise(F.lit("bad_time")).alias("reason"),
            )
            .distinct()
        )
        sinks.write_tables({"rejected_lines": rejected}, run_root)
        requests_df = parsed.filter(F.col("valid")).select(*parse.REQUEST_COLUMNS).distinct()
        enriched_df = enrich.tag_domestic(enrich.enrich_requests(requests_df, enrich.asn_block_bounds(blocks)), keywords)
        sinks.write_tables({"before_filter": enriched_df}, run_root, partition_by=("source",))
    finally:
        parsed.unpersist()

    before = sinks.read_table(spark, f"{run_root}/before_filter")
    report_cols = [*parse.REQUEST_COLUMNS, "asn", "org"]
    sinks.write_tables(
        {
            "after_filter": before.filter(~F.col("is_domestic")).select(*report_cols),
            "only_domestic": before.filter(F.col("is_domestic")).select(*report_cols),
        },
        run_root,
        partition_by=("source",),
    )
    counted = cut_lineage(summarize.ip_summary(before, ("source",), domestic=F.col("is_domestic")))
    summary = counted.drop("domestic")
    sinks.write_daily_summary(summary, summary_root, week)
    per_minute = summarize.hits_per_minute(before, ("source",))
    sinks.write_tables(
        {
            "ip_summary_top30": summarize.top_ip_summary(summary, top_summary, ("source",)),
            "per_min_top50": summarize.top_ip_minutes(per_minute, summary, top_minutes, ("source",))
            .repartition("source")
            .sortWithinPartitions("source", "ip", "minute"),
        },
        run_root,
    )
    request_stats = counted.groupBy("source").agg(
        F.sum("hits").alias("valid"),
        F.sum("domestic").alias("domestic"),
        F.sum(F.col("hits") - F.col("domestic")).alias("non_domestic"),
        F.count("ip").alias("distinct_ips"),
    )
    stats = (
        sinks.read_table(spark, f"{run_root}/line_stats")
        .filter(F.col("parsed") > 0)
        .join(request_stats, "source", "left")
        .select(
            "source",
            "total_lines",
            "parsed",
            (F.col("total_lines") - F.col("parsed")).alias("skipped"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("valid", "domestic", "non_domestic",
                                                                               "distinct_ips")],
        )
    )
    sinks.write_tables({"source_stats": stats}, run_root)
    return sinks.read_table(spark, f"{run_root}/source_stats")


def daily_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily analysis job over every log file; report tables go to a new run folder."""
    out = run_folder(spark, "daily_log_report")
    return run_daily_report(
        spark,
        tables.access_lines(spark, tables_dir),
        tables.asn_blocks(spark, tables_dir),
        f"{out}/reports",
        f"{out}/ip_summary",
    )
