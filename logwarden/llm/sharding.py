"""Splits a corpus into shards of nearly equal bytes by sampled splitters.

Records are ordered by the hash of their text, then by id.  A sample in which each
record's chance follows its size gives quantile boundaries, which cut that order
into many ranges of about equal bytes.  A range that still holds too much is subdivided by
text, and a text whose copies alone are too much for a range and for a 32nd of a shard by id.  Running sums over
the ranges place every record on one line of bytes, which is cut into equal shards.

Only the sample, one row per range and one per text that is too much for a range reach
the driver or a broadcast; all are bounded by ``ranges``.  Copies of a text land in one
shard unless they were split.

Defined results: a null text has no bytes and the checksum of the empty text; every
record weighs one byte more than its text, so empty texts are spread as well; rows
with equal id and text take neighbouring slots in any order; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

RANGES = 1024
SAMPLE_PER_RANGE = 32
#: Copies of a text are kept together up to this part of a shard.
KEPT_WHOLE = 1 / 32
_UNIT = 1 << 40


def _boundaries(records: DataFrame, total: int, ranges: int, per_range: int) -> list[int]:
    """Quantile boundaries of the keys, from a sample weighted by size."""
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(_UNIT)) / _UNIT
    wanted = F.col("size") * (ranges * per_range / total)
    keys = sorted(row.key for row in records.filter(chance < wanted).select("key").collect())
    return [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []


def _range_of(key: Column, boundaries: list[int], ranges: int) -> Column:
    """How many boundaries are at or below ``key``, by binary search."""
    if not boundaries:
        return F.lit(0)
    values = F.array(*[F.lit(b).cast("long") for b in boundaries])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(ranges.bit_length() - 1))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(F.element_at(values, low + step) <= key, low + step).otherwise(low),
    )


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranges: int = RANGES,
    sample_per_range: int = SAMPLE_PER_RANGE,
) -> DataFrame:
    """Every record with its shard and its slot there (gapless from 0).

    ``ranges`` (a power of two) sets how finely the corpus is cut; each task orders one
    range, so raise it with the corpus.  Returns doc_id, size, text_crc32, shard, slot.
    """
    if ranges < 2 or ranges & (ranges - 1):
        raise ValueError("ranges must be a power of two above 1")
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    limit = 2 * total / ranges
    # Texts that are repeated too often for one range: at most half as many as there are ranges.
    heavy = cut_lineage(
        records.groupBy("key")
        .agg(F.sum("size").alias("bytes"))
        .filter(F.col("bytes") > max(limit, KEPT_WHOLE * total / shards))
        .select("key", F.ceil(F.col("bytes") / limit).alias("key_parts"))
        .withColumn("first_part", F.sum("key_parts").over(Window.orderBy("key")) - F.col("key_parts") + ranges)
    )
    in_range = records.withColumn(
        "range", _range_of(F.col("key"), _boundaries(records, total, ranges, sample_per_range), ranges)
    ).join(F.broadcast(heavy), "key", "left")
    whole = F.col("key_parts").isNull()
    parts = in_range.filter(whole).groupBy("range").agg(F.ceil(F.sum("size") / limit).alias("parts"))
    in_cell = in_range.join(F.broadcast(parts), "range", "left").withColumn(
        "part",
        F.when(whole, F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts"))).otherwise(
            F.col("first_part") + F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("key_parts"))
        ),
    )
    # One row per cell, so the running sum over all of them is small.
    cells = (
        in_cell.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("base", F.sum("bytes").over(Window.orderBy("range", "part")) - F.col("bytes"))
        .drop("bytes")
    )
    in_order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32")
    start = F.col("base") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    text_start = F.min("start").over(Window.partitionBy("range", "part", "key"))
    placed = cut_lineage(
        in_cell.join(F.broadcast(cells), ["range", "part"])
        .withColumns({"start": start, "place": F.row_number().over(in_order)})
        .withColumn("start", F.when(whole, text_start).otherwise(F.col("start")))
        .withColumn("shard", F.least(F.floor(F.col("start") * shards / total), F.lit(shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "range", "part", "place", "shard")
    )
    runs = placed.groupBy("range", "part", "shard").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    return placed.join(
        F.broadcast(runs.withColumn("before", before).drop("rows")), ["range", "part", "shard"]
    ).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
