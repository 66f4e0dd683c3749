"""Column-level building blocks: every function takes and returns ``Column`` objects."""

from logwarden.functions.ip import ip_bucket, ipv4_to_long, is_ipv4, with_ipv6_flag, with_network_bounds
from logwarden.functions.numeric import (
    decimal_or_null,
    integer_or_zero,
    ratio,
    round2,
    round2_keep_infinite,
    truncated_or_null,
    truncated_or_zero,
)
from logwarden.functions.rules import DOMESTIC_KEYWORDS, is_4xx, is_5xx, is_domestic, threat_flags
from logwarden.functions.text import (
    base_name,
    csv_fields,
    drop_replacement_chars,
    drop_undecodable,
    export_label,
    file_stem,
    strip_text,
)
from logwarden.functions.timefmt import (
    date_from_digits,
    floor_minute,
    instant_to_utc_ntz,
    iso_week_label,
    log_time_utc,
    parse_wall_clock,
    seconds_between,
    span_minutes,
    utc_to_local,
)

__all__ = [
    "DOMESTIC_KEYWORDS",
    "base_name",
    "csv_fields",
    "date_from_digits",
    "decimal_or_null",
    "drop_replacement_chars",
    "drop_undecodable",
    "export_label",
    "file_stem",
    "floor_minute",
    "instant_to_utc_ntz",
    "integer_or_zero",
    "ip_bucket",
    "ipv4_to_long",
    "is_4xx",
    "is_5xx",
    "is_domestic",
    "is_ipv4",
    "iso_week_label",
    "log_time_utc",
    "with_ipv6_flag",
    "with_network_bounds",
    "parse_wall_clock",
    "ratio",
    "round2",
    "round2_keep_infinite",
    "seconds_between",
    "span_minutes",
    "strip_text",
    "threat_flags",
    "truncated_or_null",
    "truncated_or_zero",
    "utc_to_local",
]
