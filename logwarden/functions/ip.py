"""IPv4/IPv6 text rules as native Column expressions.

Everything here stays inside the JVM (regular expressions, string splits and
integer arithmetic), so it runs under whole-stage code generation and never
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One decimal octet 0-255 written without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"

_HEX = "[0-9A-Fa-f]{1,4}"
_IPV6_FULL = rf"^({_HEX}:){{7}}{_HEX}\z"
_IPV6_COMPRESSED = rf"^(({_HEX}:){{0,6}}{_HEX})?::(({_HEX}:){{0,6}}{_HEX})?\z"

ALL_ONES = 4294967295
BUCKET_BITS = 16


def shift_left(col: Column, bits: Column) -> Column:
    """``col << bits`` where the shift amount is itself a column."""
    return F.call_function("shiftleft", col, bits)


def shift_right(col: Column, bits: Column) -> Column:
    """``col >> bits`` where the shift amount is itself a column."""
    return F.call_function("shiftright", col, bits)


def is_ipv4(col: Column) -> Column:
    """True when the text is exactly four decimal octets 0-255 without leading zeros."""
    return F.coalesce(col.rlike(IPV4_PATTERN), F.lit(False))


def _dotted_to_long(col: Column) -> Column:
    def octet(k: int) -> Column:
        return F.split_part(col, F.lit("."), F.lit(k)).cast("bigint")

    return octet(1) * 16777216 + octet(2) * 65536 + octet(3) * 256 + octet(4)


def ipv4_to_long(col: Column) -> Column:
    """Unsigned 32-bit value of an IPv4 address, null for any other text."""
    return F.when(is_ipv4(col), _dotted_to_long(col))


def ip_bucket(number: Column) -> Column:
    """The /16 bucket of an address number, the equi-join key of the range lookup."""
    return F.shiftright(number, BUCKET_BITS)


def _dotted(value: int) -> str:
    return ".".join(str((value >> shift) & 255) for shift in (24, 16, 8, 0))


def _mask_prefixes() -> dict[str, int]:
    """Dotted mask text to prefix length: the 33 contiguous netmasks, then the host masks
    that are not also netmasks (``0.0.0.0`` and ``255.255.255.255`` read as netmasks)."""
    table: dict[str, int] = {}
    for length in range(33):
        table[_dotted(ALL_ONES ^ ((1 << (32 - length)) - 1))] = length
    for length in range(33):
        table.setdefault(_dotted((1 << (32 - length)) - 1), length)
    return table


MASK_PREFIXES = _mask_prefixes()


def with_network_bounds(df: DataFrame, network: str = "network", prefix: str = "") -> DataFrame:
    """Adds ``{prefix}ip_start`` and ``{prefix}ip_end``: the inclusive bounds of an IPv4 network.

    Accepts a bare address (a /32), ``addr/prefix`` with a prefix of 0 to 32, a
    contiguous dotted netmask or its inverse host mask.  Host bits are cleared.
    Both bounds are null for IPv6 and every malformed value.  Each step refers to
    the previous one once, so the expressions stay small when Catalyst inlines them.
    """
    net = F.col(network)
    parts = df.withColumn("_nb_parts", F.split(net, "/"))
    pieces = parts.withColumns(
        {
            "_nb_addr": F.when(F.size("_nb_parts") <= 2, F.col("_nb_parts").getItem(0)),
            "_nb_suffix": F.when(F.size("_nb_parts") == 2, F.element_at(F.col("_nb_parts"), F.lit(2))),
        }
    )
    mask_map = F.create_map(*[x for k, v in MASK_PREFIXES.items() for x in (F.lit(k), F.lit(v))])
    suffix = F.col("_nb_suffix")
    numeric = suffix.try_cast("bigint")
    prefix_len = (
        F.when(suffix.isNull(), F.lit(32))
        .when(suffix.rlike(r"^[0-9]+\z"), F.when(numeric <= 32, numeric.cast("int")))
        .otherwise(F.try_element_at(mask_map, suffix))
    )
    typed = pieces.withColumns(
        {
            "_nb_base": ipv4_to_long(F.col("_nb_addr")),
            "_nb_size": shift_left(F.lit(1).cast("bigint"), 32 - prefix_len),
        }
    )
    base = F.col("_nb_base")
    bounded = typed.withColumn(f"{prefix}ip_start", base - F.pmod(base, F.col("_nb_size"))).withColumn(
        f"{prefix}ip_end", F.col(f"{prefix}ip_start") + F.col("_nb_size") - 1
    )
    return bounded.drop("_nb_parts", "_nb_addr", "_nb_suffix", "_nb_base", "_nb_size")


def with_ipv6_flag(df: DataFrame, network: str = "network", out: str = "is_ipv6") -> DataFrame:
    """Adds ``out``: the text is an IPv6 address in standard notation, optionally with /0-128.

    A dotted IPv4 tail (``::ffff:1.2.3.4``) counts as the last two groups.
    """
    net = F.col(network)
    split_prefix = r"^([^/]*)(/([0-9]{1,3}))?$"
    stage1 = df.withColumns(
        {
            "_v6_shape": F.coalesce(net.rlike(split_prefix), F.lit(False)),
            "_v6_body": F.regexp_extract(net, split_prefix, 1),
            "_v6_prefix": F.regexp_extract(net, split_prefix, 3),
        }
    )
    body = F.col("_v6_body")
    tail = F.regexp_extract(body, r"^(.*:)([0-9]+\.[0-9.]*)$", 2)
    head = F.regexp_extract(body, r"^(.*:)([0-9]+\.[0-9.]*)$", 1)
    stage2 = stage1.withColumn(
        "_v6_hex", F.when(tail == "", body).when(is_ipv4(tail), F.concat(head, F.lit("0:0")))
    )
    hexed = F.col("_v6_hex")
    groups = F.size(F.filter(F.split(hexed, ":"), lambda g: g != ""))
    hex_ok = hexed.rlike(_IPV6_FULL) | (hexed.rlike(_IPV6_COMPRESSED) & (groups <= 7))
    prefix_ok = (F.col("_v6_prefix") == "") | (F.col("_v6_prefix").cast("int") <= 128)
    flag = F.coalesce(F.col("_v6_shape") & hex_ok & prefix_ok, F.lit(False))
    return stage2.withColumn(out, flag).drop("_v6_shape", "_v6_body", "_v6_prefix", "_v6_hex")
