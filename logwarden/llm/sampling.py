"""Bounded training samples that depend on the rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(table: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``table``, those with the smallest hash of ``key``.

    Rows whose hash is too large to be among them are left out where they are read.  So about
    twice the sample is moved, and not a full sample from every partition.
    """
    total = table.count()
    place = F.xxhash64(key)
    if total > 2 * rows:
        table = table.filter(place < F.lit(2 * rows * 2**64 // total - 2**63))
    return table.orderBy(place, key).limit(rows)
