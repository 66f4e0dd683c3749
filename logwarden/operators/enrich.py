"""ASN blocks, the nearest-block-below lookup and the domestic ISP split.

The lookup is a left as-of range join: an address takes the block with the
greatest start at or below it and keeps it only if it also lies at or below
that block's end.  Spark has no as-of join, so the blocks are turned into a
*lookup dimension* of disjoint cover ranges, one per distinct block start,
reaching up to the next start.  Every address at or above the lowest start
falls in exactly one cover range, which is found by an equi-join on the /16
bucket of the address plus a ``between`` check.  Cover ranges are disjoint, so
exploding them over their buckets adds at most 65,536 rows in total.

Nothing in the dimension is ordered globally: ranks within a bucket use a
window partitioned by bucket, and the hand-off between buckets uses a summary
of at most 65,536 rows (one per /16 bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.ip import (
    BUCKET_BITS,
    ip_bucket,
    ipv4_to_long,
    is_ipv4,
    with_ipv6_flag,
    with_network_bounds,
    shift_right,
)
from logwarden.functions.rules import DOMESTIC_KEYWORDS, is_domestic
from logwarden.session import cut_lineage

MAX_ADDRESS = 4294967295

# Broadcast the lookup dimension only below this many rows (about 100 bytes each);
# above it the join shuffles on the bucket instead.
BROADCAST_MAX_ROWS = 3_000_000


def asn_block_bounds(blocks: DataFrame) -> DataFrame:
    """Valid IPv4 blocks with ``asn``, ``org`` and numeric ``ip_start``/``ip_end``; repeats kept."""
    named = blocks.select(
        "network",
        F.col("autonomous_system_number").cast("bigint").alias("asn"),
        F.col("autonomous_system_organization").alias("org"),
    )
    return with_network_bounds(named).filter(F.col("ip_start").isNotNull())


def invalid_asn_blocks(blocks: DataFrame) -> DataFrame:
    """Rows that are not usable IPv4 blocks, with ``reason`` ``ipv6`` or ``invalid``."""
    return (
        with_ipv6_flag(with_network_bounds(blocks).filter(F.col("ip_start").isNull()))
        .select(
            "network",
            F.col("autonomous_system_number").cast("bigint").alias("asn"),
            F.when(F.col("is_ipv6"), F.lit("ipv6")).otherwise(F.lit("invalid")).alias("reason"),
        )
    )


def lookup_dimension(bounds: DataFrame) -> DataFrame:
    """Disjoint cover ranges of the nearest-below rule, exploded over /16 buckets.

    Columns: ``bucket``, ``ip_start``, ``cover_end`` (one below the next start),
    ``ip_end`` (end of the chosen block), ``asn``, ``org`` and ``reach`` (largest
    end of any block starting at or below ``ip_start``).  Among blocks with equal
    starts the narrowest wins, then the highest ASN (null lowest), then the
    greatest organisation.
    """
    # One shuffle on the /16 bucket serves every step below: both windows and the
    # per-bucket summary are clustered by it, so Spark adds no further exchange.
    by_bucket = bounds.withColumn("start_bucket", ip_bucket(F.col("ip_start"))).repartition("start_bucket")
    same_start = Window.partitionBy("start_bucket", "ip_start")
    tie_break = same_start.orderBy(F.asc("ip_end"), F.desc_nulls_last("asn"), F.desc_nulls_last("org"))
    ranked = by_bucket.withColumns(
        {"_rank": F.row_number().over(tie_break), "max_end": F.max("ip_end").over(same_start)}
    )
    starts = ranked.filter(F.col("_rank") == 1).select(
        "ip_start", "ip_end", "asn", "org", "max_end", "start_bucket"
    )

    in_bucket = Window.partitionBy("start_bucket").orderBy("ip_start")
    starts = starts.withColumns(
        {
            "next_in_bucket": F.lead("ip_start").over(in_bucket),
            "reach_in_bucket": F.max("max_end").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )

    # One row per non-empty /16 bucket, at most 65,536 rows whatever the input size.
    buckets = starts.groupBy("start_bucket").agg(
        F.min("ip_start").alias("first_start"), F.max("max_end").alias("bucket_max_end")
    )
    across = Window.orderBy("start_bucket")
    buckets = buckets.select(
        "start_bucket",
        F.lead("first_start").over(across).alias("next_bucket_start"),
        F.max("bucket_max_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("reach_before"),
    )

    ranges = starts.join(F.broadcast(buckets), "start_bucket").select(
        "ip_start",
        (F.coalesce(F.col("next_in_bucket"), F.col("next_bucket_start"), F.lit(MAX_ADDRESS + 1)) - 1).alias(
            "cover_end"
        ),
        "ip_end",
        "asn",
        "org",
        F.greatest(F.col("reach_in_bucket"), F.coalesce(F.col("reach_before"), F.lit(-1))).alias("reach"),
    )
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(ip_bucket(F.col("ip_start")), ip_bucket(F.col("cover_end")))),
    )


def _dimension_side(dim: DataFrame) -> DataFrame:
    """Materialises the dimension once, then broadcasts it when its row count is within the bound.

    Above the bound it is left to a shuffle join on the bucket.  The checkpoint
    means the count and the join read the same stored rows instead of building
    the dimension twice.
    """
    stored = cut_lineage(dim)
    rows = stored.count()
    return F.broadcast(stored) if rows <= BROADCAST_MAX_ROWS else stored


def resolve_addresses(df: DataFrame, bounds: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Adds ``asn``, ``org`` and lookup diagnostics to every row of ``df``; the row count is unchanged.

    Added columns: ``asn``, ``org``, ``_n`` (address number or null), ``_matched``
    (the chosen block contains the address) and ``_contained`` (some block
    contains it).
    """
    dim = lookup_dimension(bounds).select(
        F.col("bucket").alias("_bucket"),
        F.col("ip_start").alias("_start"),
        F.col("cover_end").alias("_cover_end"),
        F.col("ip_end").alias("_end"),
        F.col("asn").alias("_asn"),
        F.col("org").alias("_org"),
        F.col("reach").alias("_reach"),
    )
    side = _dimension_side(dim)
    keyed = df.withColumn("_n", ipv4_to_long(F.col(ip_col))).withColumn(
        "_key", F.shiftright(F.col("_n"), BUCKET_BITS)
    )
    joined = keyed.join(
        side,
        (F.col("_key") == F.col("_bucket")) & F.col("_n").between(F.col("_start"), F.col("_cover_end")),
        "left",
    )
    matched = F.coalesce(F.col("_n") <= F.col("_end"), F.lit(False))
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(matched, F.col("_asn")).alias("asn"),
        F.when(matched, F.col("_org")).alias("org"),
        F.col("_n"),
        matched.alias("_matched"),
        F.coalesce(F.col("_reach") >= F.col("_n"), F.lit(False)).alias("_contained"),
    )


def asn_lookup(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per distinct client ``ip`` of the requests with its ``asn`` and ``org``."""
    ips = requests.select("ip").filter(F.col("ip").isNotNull()).distinct()
    return resolve_addresses(ips, bounds).select("ip", "asn", "org")


def enrich_requests(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every request with ``asn`` and ``org`` of its client address (null when unresolved).

    The range join runs per row against the broadcast dimension, so the large
    request table is never shuffled for the lookup and a hot address causes no skew.
    """
    return resolve_addresses(requests, bounds).drop("_n", "_matched", "_contained")


def unresolved_ip_traffic(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per client ``ip`` with no ASN: its ``hits`` and the ``reason`` the lookup failed."""
    per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    resolved = resolve_addresses(per_ip, bounds)
    reason = (
        F.when(~is_ipv4(F.col("ip")), F.lit("not_address"))
        .when(F.col("_matched"), F.lit("null_asn"))
        .when(F.col("_contained"), F.lit("nested_gap"))
        .otherwise(F.lit("no_block"))
    )
    return resolved.filter(F.col("asn").isNull()).select("ip", "hits", reason.alias("reason"))


def tag_domestic(df: DataFrame, keywords: Sequence[str] = DOMESTIC_KEYWORDS) -> DataFrame:
    """Adds ``is_domestic``: the organisation names a domestic ISP keyword."""
    return df.withColumn("is_domestic", is_domestic(F.col("org"), keywords))


def domestic_split_stats(enriched: DataFrame, keywords: Sequence[str] = DOMESTIC_KEYWORDS) -> DataFrame:
    """Per source: requests before the domestic filter, after it, and domestic only."""
    flag = is_domestic(F.col("org"), keywords)
    return enriched.groupBy("source").agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(~flag).alias("after"),
        F.count_if(flag).alias("domestic"),
    )


def domestic_org_tags(blocks: DataFrame, keywords: Sequence[str] = DOMESTIC_KEYWORDS) -> DataFrame:
    """Per distinct organisation of the ASN table: ``is_domestic`` and the number of rows naming it."""
    org = F.col("autonomous_system_organization")
    return (
        blocks.filter(org.isNotNull())
        .groupBy(org.alias("org"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("org", is_domestic(F.col("org"), keywords).alias("is_domestic"), "n_rows")
    )


def asn_block_overlaps(bounds: DataFrame) -> DataFrame:
    """Pairs of distinct networks whose ranges share an address, with the addresses lost to nesting.

    Every block is an aligned CIDR range, so two blocks overlap exactly when one
    contains the other's start at the other's prefix length.  Each network is
    probed once per prefix length present in the table (at most 33) with its
    start masked to that length, and equi-joined with the networks keyed by
    their own prefix and start.  The join emits only overlapping pairs, never all
    pairs and never a range enumerated address by address.
    """
    nets = bounds.groupBy("network").agg(
        F.first("ip_start").alias("ip_start"), F.first("ip_end").alias("ip_end"), F.first("asn").alias("asn")
    )
    prefix = 32 - F.bit_count(F.col("ip_end") - F.col("ip_start"))
    keyed = nets.withColumn("prefix", prefix.cast("int"))
    build = keyed.select(
        F.col("network").alias("b_net"),
        F.col("ip_start").alias("b_start"),
        F.col("ip_end").alias("b_end"),
        F.col("asn").alias("b_asn"),
        "prefix",
        shift_right(F.col("ip_start"), 32 - F.col("prefix")).alias("key"),
    )
    # At most 33 prefix lengths exist; each network is probed once per length present.
    lengths = sorted(r["prefix"] for r in keyed.select("prefix").distinct().collect())
    probe = nets.select(
        F.col("network").alias("a_net"),
        F.col("ip_start").alias("a_start"),
        F.col("ip_end").alias("a_end"),
        F.col("asn").alias("a_asn"),
        F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("prefix"),
    ).withColumn("key", shift_right(F.col("a_start"), 32 - F.col("prefix")))
    pairs = probe.join(_dimension_side(build), ["prefix", "key"]).filter(F.col("a_net") != F.col("b_net"))
    b_outer = (F.col("b_start") < F.col("a_start")) | (
        (F.col("b_start") == F.col("a_start"))
        & ((F.col("b_end") > F.col("a_end")) | ((F.col("b_end") == F.col("a_end")) & (F.col("b_net") < F.col("a_net"))))
    )
    oriented = pairs.select(
        F.when(b_outer, F.col("b_net")).otherwise(F.col("a_net")).alias("outer_network"),
        F.when(b_outer, F.col("a_net")).otherwise(F.col("b_net")).alias("inner_network"),
        F.when(b_outer, F.col("b_asn")).otherwise(F.col("a_asn")).alias("outer_asn"),
        F.when(b_outer, F.col("a_asn")).otherwise(F.col("b_asn")).alias("inner_asn"),
        F.when(b_outer, F.col("b_start")).otherwise(F.col("a_start")).alias("o_start"),
        F.when(b_outer, F.col("b_end")).otherwise(F.col("a_end")).alias("o_end"),
        F.when(b_outer, F.col("a_start")).otherwise(F.col("b_start")).alias("i_start"),
        F.when(b_outer, F.col("a_end")).otherwise(F.col("b_end")).alias("i_end"),
    ).dropDuplicates(["outer_network", "inner_network"])
    nested = (F.col("i_start") >= F.col("o_start")) & (F.col("i_end") <= F.col("o_end"))
    gap = F.when(nested, F.greatest(F.col("o_end") - F.col("i_end"), F.lit(0))).otherwise(F.lit(0))
    return oriented.select(
        "outer_network",
        "inner_network",
        "outer_asn",
        "inner_asn",
        nested.alias("nested"),
        gap.cast("bigint").alias("gap_addresses"),
    )
