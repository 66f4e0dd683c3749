"""Firewall blocklists: the fewest networks that hold exactly a set of addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.ip import ipv4_to_long, is_ipv4, shift_left, shift_right

_HALF = 16


def long_to_ipv4(number: Column) -> Column:
    """An address number as dotted text."""
    return F.concat_ws(".", *[F.shiftright(number, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)])


def _with_largest_block(numbers: DataFrame, group: list[str], number: str) -> DataFrame:
    """Adds ``bits``: the size, as a power of two, of the largest aligned block around a number that is full.

    The numbers of a group are distinct and span 16 bits at most.  Numbers without a gap between
    them form a run, and a block is full if it lies within one run.
    """
    run = F.col(number) - F.row_number().over(Window.partitionBy(*group).orderBy(number))
    in_run = Window.partitionBy(*group, "_run")
    bounded = numbers.withColumn("_run", run).withColumns(
        {"_first": F.min(number).over(in_run), "_last": F.max(number).over(in_run)}
    )

    def is_full(bits: Column) -> Column:
        begin = shift_left(shift_right(F.col(number), bits), bits)
        return (begin >= F.col("_first")) & (begin + shift_left(F.lit(1).cast("bigint"), bits) - 1 <= F.col("_last"))

    sizes = F.sequence(F.lit(0), F.lit(_HALF))
    return bounded.withColumn("bits", F.array_max(F.filter(sizes, is_full))).drop("_run", "_first", "_last")


def covering_networks(addresses: DataFrame) -> DataFrame:
    """Per week, the smallest set of networks that holds exactly the given addresses.

    ``addresses`` has week, ip and hits; texts that are no IPv4 address are left out.  Returns week,
    network, addresses and hits.  Addresses are looked at within their /16 block; full /16
    blocks, 65,536 a week at most, are then merged in the same way.
    """
    known = (
        addresses.withColumn("n", ipv4_to_long(F.col("ip")))
        .filter(F.col("n").isNotNull())
        .groupBy("week", "n")
        .agg(F.sum("hits").alias("hits"))
        .withColumn("upper", F.shiftright("n", _HALF))
    )
    sized = _with_largest_block(known, ["week", "upper"], "n")
    blocks = sized.groupBy("week", "bits", shift_left(shift_right(F.col("n"), F.col("bits")), F.col("bits")).alias("begin")).agg(
        F.count("*").alias("addresses"), F.sum("hits").alias("hits")
    )
    full = blocks.filter(F.col("bits") == _HALF).withColumn("upper", F.shiftright("begin", _HALF)).drop("bits", "begin")
    merged = (
        _with_largest_block(full, ["week"], "upper")
        .withColumn("begin", shift_left(shift_right(F.col("upper"), F.col("bits")), F.col("bits") + _HALF))
        .groupBy("week", (F.col("bits") + _HALF).alias("bits"), "begin")
        .agg(F.sum("addresses").alias("addresses"), F.sum("hits").alias("hits"))
    )
    return blocks.filter(F.col("bits") < _HALF).unionByName(merged).select(
        "week",
        F.concat(long_to_ipv4(F.col("begin")), F.lit("/"), (32 - F.col("bits")).cast("string")).alias("network"),
        "addresses",
        "hits",
    )


def _networks_around(number: Column) -> Column:
    """All 33 networks that hold an address, as text."""

    def network(bits: Column) -> Column:
        begin = shift_left(shift_right(number, bits), bits)
        return F.concat(long_to_ipv4(begin), F.lit("/"), (32 - bits).cast("string"))

    return F.transform(F.sequence(F.lit(0), F.lit(32)), network)


def backtest(weekly: DataFrame, traffic: DataFrame) -> DataFrame:
    """Holds each week's blocklist against the traffic of the week after it.

    ``weekly`` has week, next_week, ip, flags and hits; ``traffic`` has week, ip, requests and ok, one row
    per week and address.  A list whose next week has no traffic gives no rows.  Its networks hold flagged
    addresses only, so the traffic that they would have stopped is that of addresses flagged before.
    """
    flagged = weekly.filter((F.col("flags") != "") & is_ipv4(F.col("ip")))
    next_week = weekly.select("week", "next_week").distinct()
    lists = covering_networks(flagged).select("week", "network").join(next_week, "week")
    lists = lists.select(F.col("next_week").alias("week"), "network").join(traffic.select("week").distinct(), "week", "left_semi")
    before = flagged.select(F.col("next_week").alias("week"), "ip")
    again = flagged.select("week", "ip", F.lit(True).alias("again"))
    stopped = traffic.join(before, ["week", "ip"]).join(again, ["week", "ip"], "left")
    # The number has its own column, so each address is parsed once, not once per network.
    numbered = stopped.withColumn("_n", ipv4_to_long(F.col("ip")))
    found = (
        numbered.withColumn("network", F.explode(_networks_around(F.col("_n"))))
        .join(lists, ["week", "network"], "left_semi")
        .groupBy("week", "network")
        .agg(
            F.sum("requests").alias("stopped"),
            F.sum("ok").alias("stopped_ok"),
            F.count("*").alias("active_ips"),
            F.count_if("again").alias("flagged_again"),
        )
    )
    return lists.join(found, ["week", "network"], "left").na.fill(0)
