"""DuckDB statements of selected queries, used as independent checks of the Spark plans.

Each ``<name>.sql`` reads the input tables as views named after them.  Placeholders
such as ``{{parsed_requests}}`` stand for the shared statements listed in
``FRAGMENTS``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
ORACLE_QUERIES = (
    "parse_log_lines",
    "parse_stats",
    "daily_ip_summary",
    "top_ip_summary",
    "hits_per_minute",
    "daily_threat_flags",
    "asn_block_bounds",
    "asn_lookup",
    "enriched_requests",
    "domestic_split_stats",
    "domestic_org_tags",
)


FRAGMENTS = {
    "parsed_requests": "parsed_requests",
    "daily_ip_summary": "daily_ip_summary",
    "daily_threat_flags": "daily_threat_flags",
    "asn_block_bounds": "asn_block_bounds",
    "asn_lookup": "asn_lookup",
    "enriched_requests": "enriched_requests",
}


def load(name: str) -> str:
    """The full statement for ``name`` with shared fragments filled in (fragments may nest)."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    while "{{" in text:
        before = text
        for key, file in FRAGMENTS.items():
            marker = "{{" + key + "}}"
            if marker in text:
                text = text.replace(marker, (_HERE / f"{file}.sql").read_text(encoding="utf-8"))
        if text == before:
            raise ValueError(f"unknown placeholder in {name}.sql")
    return text


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in ORACLE_QUERIES}
