"""Business rules of the triage jobs: domestic ISP keywords, status classes and threat flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Organisation keywords of domestic (Korean) ISPs; matched as lower-case substrings.
DOMESTIC_KEYWORDS = (
    "Korea Telecom",
    "KT",
    "SK",
    "SK Broadband",
    "SKTelecom",
    "LG",
    "Hanaro",
    "BORANET",
    "KORNET",
)

# Default thresholds of the threat flags.
HIGH_RPM_THRESHOLD = 60.0
SCANNER_PCT_4XX = 70.0
SERVER_ERROR_PCT_5XX = 10.0
SERVER_ERROR_COUNT_5XX = 50

FLAG_NAMES = ("HIGH_RPM", "SCANNER_LIKE", "SERVER_ERROR_FOCUS")


def is_domestic(org: Column, keywords: Sequence[str] = DOMESTIC_KEYWORDS) -> Column:
    """True when the lower-cased organisation contains any lower-cased keyword; null is False.

    Matching is by substring anywhere, so names such as "Alaska" count as domestic.
    """
    lowered = F.lower(org)
    hit = F.lit(False)
    for word in dict.fromkeys(k.lower() for k in keywords):
        hit = hit | lowered.contains(word)
    return F.coalesce(hit, F.lit(False))


def is_4xx(status: Column) -> Column:
    return F.coalesce(status.between(400, 499), F.lit(False))


def is_5xx(status: Column) -> Column:
    return F.coalesce(status.between(500, 599), F.lit(False))


def threat_flags(
    rpm: Column,
    pct_4xx: Column,
    pct_5xx: Column,
    cnt_5xx: Column,
    rpm_th: float = HIGH_RPM_THRESHOLD,
    p4_th: float = SCANNER_PCT_4XX,
    p5_th: float = SERVER_ERROR_PCT_5XX,
    c5_cnt: int = SERVER_ERROR_COUNT_5XX,
) -> Column:
    """Comma-joined flags in fixed order; empty text when none applies; null rates raise nothing."""
    high = F.when(F.coalesce(rpm >= rpm_th, F.lit(False)), F.lit(FLAG_NAMES[0]))
    scan = F.when(F.coalesce(pct_4xx >= p4_th, F.lit(False)), F.lit(FLAG_NAMES[1]))
    err = F.when(
        F.coalesce(pct_5xx >= p5_th, F.lit(False)) | F.coalesce(cnt_5xx >= c5_cnt, F.lit(False)),
        F.lit(FLAG_NAMES[2]),
    )
    return F.concat_ws(",", high, scan, err)
