"""Groups near copies of texts by their SimHash fingerprints.

A fingerprint bit is set if it is set in over half the hashes of a text's word shingles.  Texts are
linked if their fingerprints differ in at most ``DISTANCE`` bits, and links are followed from text
to text.

Candidates come from the generalised pigeonhole principle: the 64 bits are cut into ``m``
partitions with thresholds that add up to ``DISTANCE - m + 1``.  Two fingerprints that are near
enough differ in one partition by its threshold at most.  Bits that agree often lie in the same
partition, so that the others tell more fingerprints apart.  How many partitions there are and the
threshold of each follow from a dynamic program over estimated candidate counts; the estimate
rests on at most ``SAMPLE`` fingerprints and affects the time taken only, not the links found.

Every fingerprint is sent to the values that it can reach in each partition and compared with
those that have one of them.  Values with over ``BLOCK`` fingerprints are dealt in pairs of
blocks.  A task returns no more links than it needs to connect what it compared.

Defined results: null texts, and texts without words, have fingerprint 0; texts of fewer words than
a shingle are one shingle; words repeat as often as they occur; rows without an id are grouped
like others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.sampling import smallest_hashes
from logwarden.llm.shingle_join import connect
from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

WORDS = 4
DISTANCE = 4
BITS = 64
SEED = 42
SAMPLE = 2_000
BLOCK = 4_096
#: Time to send a fingerprint to one value, in comparisons of two fingerprints.
_SEND = 100


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The SimHash of a text given as UTF-8; A-Z are lower-cased and words end at ASCII white space."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(found) - words + 1)]
    bounds = zip(starts.tolist(), ends[min(words, len(found)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in bounds), np.uint64, len(starts))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = np.array([fingerprint(text) for text in batch["text"]], np.uint64)
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})


def correlated_groups(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Deals the columns of ``bits`` into groups of nearly equal size, those that vary together into the same."""
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred**2).sum(0)) + 1e-9
    related = np.abs(centred.T @ centred / np.outer(scale, scale))
    left, dealt = list(range(bits.shape[1])), []
    for nth in range(groups):
        size = len(left) // (groups - nth)
        group = [left.pop(int(related[np.ix_(left, left)].sum(0).argmax()))]
        while len(group) < size:
            group.append(left.pop(int(related[np.ix_(group, left)].sum(0).argmax())))
        dealt.append(sorted(group))
    return dealt


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``total``; ``costs[i][t]`` is the cost of threshold ``t`` - 1 in partition i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for step, price in enumerate(options):
                way = (cost + price, [*chosen, step - 1])
                if spent + step - 1 not in reached or way < reached[spent + step - 1]:
                    reached[spent + step - 1] = way
        best = reached
    return best[total]


def partitions(sample: np.ndarray, rows: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """The bits and the threshold of each partition for ``rows`` fingerprints that look like ``sample``."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
    plans = []
    for groups in range(2, distance + 2):
        dealt, costs = correlated_groups(bits, groups), []
        for group in dealt:
            own = bits[:, group]
            ones = own.sum(1)
            apart = np.rint(ones[:, None] + ones - 2 * own @ own.T)[np.triu_indices(len(own), 1)]
            costs.append([0.0])
            for threshold in range(distance + 1):
                reached = sum(comb(len(group), flips) for flips in range(threshold + 1))
                seen = (apart <= threshold).mean() if len(apart) else 0.0
                near = max(seen, reached / 2 ** len(group)) * rows * rows / 2
                costs[-1].append(near + _SEND * rows * (reached + 1) / 2)
        cost, thresholds = allocate(costs, distance - groups + 1)
        plans.append((cost, list(zip(dealt, thresholds))))
    return min(plans)[1]


def _reached(bits: list[int], threshold: int) -> Column:
    """The values of one partition that a fingerprint is sent to: its own and the smaller ones within reach."""
    signed = lambda number: number - 2**BITS if number >> (BITS - 1) else number
    mask = signed(sum(1 << bit for bit in bits))
    flips = [signed(sum(1 << b for b in some)) for n in range(1, threshold + 1) for some in combinations(bits, n)]
    own = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))
    if not flips:
        return F.array(own)
    others = F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: own.bitwiseXOR(flip))
    return F.concat(F.array(own), F.filter(others, lambda value: value < own))


def _links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Compares the fingerprints of each bucket; the rows arrive sorted by bucket, and one may span batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        begins = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1]))
        rest = rows.iloc[begins:]
        yield _forest(rows.iloc[:begins], distance)
    if rest is not None:
        yield _forest(rest, distance)


def _forest(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect whatever is linked within the buckets, without any that closes a circle."""
    bucket, prints = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy()
    unsigned, leader, found = prints.view(np.uint64), np.arange(len(rows)), []

    def find(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    left = np.arange(len(rows))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(rows)]
        left = left[bucket[left] == bucket[left + step]]
        near = left[np.bitwise_count(unsigned[left] ^ unsigned[left + step]) <= distance]
        near = near[leader[near] != leader[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                leader[max(a, b)] = min(a, b)
                found.append((i, i + step))
        while len(near) and (leader != leader[leader]).any():
            leader = leader[leader]
    ends = prints[np.array(found, np.int64).reshape(-1, 2)]
    return pd.DataFrame({"node": ends.max(1), "lowest": ends.min(1)})


def _near_links(prints: DataFrame, distance: int, block: int) -> DataFrame:
    """(node, lowest) links that connect all fingerprints within ``distance`` of each other."""
    sample = np.array([r[0] for r in smallest_hashes(prints.select("fingerprint"), "fingerprint", SAMPLE).collect()], np.int64)
    plan = partitions(sample.view(np.uint64), prints.count(), distance)
    sent = [
        F.transform(_reached(bits, threshold), lambda value, nth=nth: F.xxhash64(F.lit(nth), value))
        for nth, (bits, threshold) in enumerate(plan)
        if threshold >= 0
    ]
    buckets = prints.select("fingerprint", F.explode(F.concat(*sent)).alias("bucket"))
    large = cut_lineage(buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter(F.col("size") > block))
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pair = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)),
    )
    dealt = buckets.join(large, "bucket", "left").withColumn("blocks", blocks).select("fingerprint", F.explode(pair).alias("bucket"))
    return (
        dealt.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(lambda batches: _links(batches, distance), "node bigint, lowest bigint")
    )


def group_by_fingerprint(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = DISTANCE, block: int = BLOCK
) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed 64 bits) and component_id, the smallest id that links lead to."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    known = cut_lineage(rows.mapInPandas(_fingerprints, "doc_id bigint, fingerprint bigint"))
    prints = cut_lineage(
        known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    if prints.isEmpty():
        return known.withColumn("component_id", F.col("doc_id"))
    classes = connect(_near_links(prints, distance, block)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(classes, "fingerprint", "left").withColumn("lowest", F.coalesce("lowest", "fingerprint"))
    smallest = placed.groupBy("lowest").agg(F.min("first_id").alias("component_id"))
    placed = cut_lineage(placed.join(smallest, "lowest").select("fingerprint", "copies", "component_id"))
    # At most 1,000 fingerprints belong to over a thousandth of the documents each; their rows are not shuffled.
    frequent = F.col("copies") > known.count() / 1000
    marked = known.join(F.broadcast(placed.filter(frequent).drop("copies")), "fingerprint", "left")
    others = marked.filter(F.col("component_id").isNull()).drop("component_id")
    columns = ["doc_id", "fingerprint", "component_id"]
    return (
        marked.filter(F.col("component_id").isNotNull())
        .select(*columns)
        .unionByName(others.join(placed.drop("copies"), "fingerprint").select(*columns))
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    grouped = group_by_fingerprint(read_table(spark, tables_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
