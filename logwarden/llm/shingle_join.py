"""Joins texts whose sets of word shingles are similar (Jaccard), through LSH banding.

Every text gets min-wise signatures, cut into ``TREES`` bands.  Texts that share a band are
candidates.  A band has the most hashes, ``DEPTH`` at most, at which a pair exactly at the
threshold shares one with at least the target ``recall``; more similar pairs are found more
surely.  This length follows from threshold and recall alone, so only that many hashes are
made.  Candidates are then verified on their shingle sets.

Texts with equal shingle sets count as one text with several copies and are never paired.
Texts with a common band are dealt into blocks, and each task verifies one pair of
blocks and returns a row per text, not per pair: its links and the smallest id linked to
it.  A pair is counted only in the first band where it matches.

Defined results: words are lower-cased and split at white space; a text of fewer than five
words is one shingle; null and empty texts are equal to each other and to nothing else; rows
without an id stay alone, without links; repeated rows are copies of each other; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
TREES = 13
DEPTH = 5
RECALL = 0.9999
BLOCK = 256
CACHED_WORDS = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (TREES, DEPTH), dtype=np.uint64) | np.uint64(1)
_FRAME_BYTES = 16 << 20


class _WordHashes(dict):
    """64-bit hash of each word; the first ``CACHED_WORDS`` words of a task are remembered."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def shingles(text: str | None, hashes: _WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes (64 bits) of the runs of ``words`` neighbouring words."""
    split = (text or "").lower().split()
    if not split:
        return np.zeros(0, dtype=np.uint64)
    singles = np.fromiter(map(hashes.__getitem__, split), dtype=np.uint64, count=len(split))
    n = max(1, len(split) - words + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(min(words, len(split))):
        runs = (runs ^ singles[i : i + n]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(found: np.ndarray, length: int) -> np.ndarray:
    """Min-wise hashes, ``length`` for each of ``TREES`` bands."""
    seeds = _SEEDS[:, :length].ravel()
    lowest = np.full(len(seeds), 2**32 - 1, dtype=np.uint64)
    for start in range(0, len(found), 4096):
        part = (found[start : start + 4096, None] * seeds) >> _SHIFT
        lowest = np.minimum(lowest, part.min(0))
    return lowest.astype("<u4")


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest band at which a pair at ``threshold`` is found with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _sketch(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        digests, tries = [], []
        for text in batch["text"]:
            found = shingles(text, hashes)
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            tries.append(signature(found, length).tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests, "tries": tries})


def _spread(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """One row per text, shared prefix and pair of blocks, with the shingles to verify."""
    columns = ["part", "doc_id", "copies", "block", "other", "tree", "tries", "found"]
    rows, size, hashes = [], 0, _WordHashes()
    for batch in batches:
        for doc_id, copies, prefixes, text in zip(*(batch[c] for c in ("doc_id", "copies", "prefixes", "text"))):
            found = shingles(text, hashes)
            tries, packed = signature(found, length).tobytes(), np.unique(found.astype("<u4")).tobytes()
            for prefix in prefixes:
                blocks = -(-prefix["texts"] // BLOCK)
                own = xxhash.xxh64_intdigest(str(doc_id)) % blocks
                for other in range(blocks):
                    pair = min(own, other), max(own, other)
                    part = xxhash.xxh64_intdigest(f"{prefix['prefix']} {pair}") >> 1
                    rows.append((part, doc_id, copies, own, sum(pair) - own, prefix["tree"], tries, packed))
                    size += len(packed) + len(tries)
                    if size > _FRAME_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[element]
    owner, column = owner[keep], column[element[keep]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), width), dtype=np.float32)
        table[owner[low:high], column[low:high] - start] = 1
        common += table @ table.T
    return common


def _links(group: pd.DataFrame, length: int, threshold: float) -> pd.DataFrame | None:
    """Links within one pair of blocks: per linked text, its links and the smallest id reached here."""
    group = group.drop_duplicates("doc_id")
    if len(group) < 2:
        return None
    tries = np.frombuffer(b"".join(group["tries"]), dtype="<u4").reshape(len(group), TREES, length)
    tree = int(group["tree"].iloc[0])
    ids, copies = group["doc_id"].to_numpy(), group["copies"].to_numpy()
    block = group["block"].to_numpy()
    paired = np.triu(np.ones((len(group), len(group)), dtype=bool), 1)
    if (block != group["other"].to_numpy()).any():
        paired &= block[:, None] != block[None, :]
    for earlier in range(tree):
        prefix = np.unique(tries[:, earlier], axis=0, return_inverse=True)[1].ravel()
        paired &= prefix[:, None] != prefix[None, :]
    sets = [np.frombuffer(found, dtype="<u4") for found in group["found"]]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    paired &= np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes)
    if not paired.any():
        return None
    common = _common(sets)
    linked = paired & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-3)
    linked |= linked.T
    lowest = ids.copy()
    while True:
        reached = np.where(linked, lowest[None, :], ids.max()).min(1)
        reached = np.minimum(lowest, reached)
        if (reached == lowest).all():
            break
        lowest = reached
    any_link = linked.any(1)
    if not any_link.any():
        return None
    return pd.DataFrame({"doc_id": ids, "links": linked @ copies, "lowest": lowest})[any_link]


def _verify(batches: Iterator[pd.DataFrame], length: int, threshold: float) -> Iterator[pd.DataFrame]:
    """Verifies the pairs of blocks, which arrive sorted; one may span two batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        part = rows["part"].to_numpy()
        cuts = np.flatnonzero(np.diff(part)) + 1
        starts = [0, *cuts.tolist()]
        found = [_links(rows.iloc[a:b], length, threshold) for a, b in zip(starts, starts[1:]) if b - a > 1]
        rest = rows.iloc[starts[-1] :]
        found = [f for f in found if f is not None]
        if found:
            yield pd.concat(found)
    if rest is not None and (found := _links(rest, length, threshold)) is not None:
        yield found


def connect(edges: DataFrame) -> DataFrame:
    """Connected components: (node, lowest) for every node that is not its component's lowest.

    ``edges`` has node and lowest, where lowest < node.  Each round links every node's
    neighbours to the smallest of them, which ends when only stars are left.
    """
    edges = cut_lineage(edges.select("node", "lowest").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "lowest").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
        both = edges.union(edges.select("lowest", "node")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("lowest"))
        larger = both.join(smallest, "node").filter(F.col("near") > F.col("node")).select("near", "lowest")
        down = larger.toDF("node", "near").distinct()
        smallest = down.groupBy("node").agg(F.min("near").alias("lowest"))
        joined = down.join(smallest, "node").filter(F.col("near") > F.col("lowest")).select("near", "lowest")
        edges = cut_lineage(joined.union(smallest).toDF("node", "lowest").distinct())


def join_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: doc_id, class_id and links.

    ``class_id`` is the smallest id that links, followed from text to text, lead to, and
    ``links`` is the number of other documents whose similarity reaches ``threshold``.
    Ids must be integers.
    """
    length = prefix_length(threshold, recall)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(rows.mapInPandas(lambda batches: _sketch(batches, length), "doc_id bigint, digest binary, tries binary"))
    known = sketches.filter(F.col("doc_id").isNotNull())
    texts = known.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("tries").alias("tries")
    )
    prefixes = F.array(
        *[
            F.struct(
                F.lit(tree).alias("tree"),
                F.xxhash64(F.lit(tree), F.substring("tries", tree * length * 4 + 1, length * 4)).alias("prefix"),
            )
            for tree in range(TREES)
        ]
    )
    under = texts.select("text_id", "copies", F.inline(prefixes))
    shared = under.groupBy("prefix").agg(F.count("*").alias("texts")).filter(F.col("texts") > 1)
    candidates = (
        under.join(shared, "prefix")
        .groupBy("text_id", "copies")
        .agg(F.collect_list(F.struct("tree", "prefix", "texts")).alias("prefixes"))
    )
    to_verify = (
        rows.join(candidates, rows["doc_id"] == candidates["text_id"])
        .select("doc_id", "copies", "prefixes", "text")
        .mapInPandas(
            lambda batches: _spread(batches, length),
            "part bigint, doc_id bigint, copies bigint, block int, other int, tree int, tries binary, found binary",
        )
    )
    verified = cut_lineage(
        to_verify.repartition("part")
        .sortWithinPartitions("part")
        .mapInPandas(
            lambda batches: _verify(batches, length, threshold), "doc_id bigint, links bigint, lowest bigint"
        )
    )
    edges = verified.filter(F.col("lowest") < F.col("doc_id")).select(F.col("doc_id").alias("node"), "lowest")
    links = verified.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("links").alias("others"))
    classes = connect(edges).withColumnsRenamed({"node": "text_id", "lowest": "class_id"})
    by_text = (
        texts.drop("tries")
        .join(links, "text_id", "left")
        .join(classes, "text_id", "left")
        .select(
            "digest",
            F.coalesce("class_id", "text_id").alias("class_id"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    alone = sketches.filter(F.col("doc_id").isNull())
    return (
        known.select("doc_id", "digest")
        .join(by_text, "digest")
        .select("doc_id", "class_id", "links")
        .unionByName(
            alone.select("doc_id", F.lit(None).cast("bigint").alias("class_id"), F.lit(0).cast("bigint").alias("links"))
        )
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of smallest id of every class, all its columns unchanged."""
    dropped = join_similar(docs).filter(F.col("doc_id") > F.col("class_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return join_similar(read_table(spark, tables_dir, "documents"))
