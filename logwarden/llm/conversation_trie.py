"""The prefix trie of many conversations: which openings they share, and how much text that saves.

Every conversation is the sequence of its turns.  Conversations are sorted by these sequences
and range-partitioned, equal ones over as many partitions as they need.  Neighbours in this
order are joined by an edge as deep as the turns that they share.  Union-find takes the edges
from the deepest up: a component is the set of conversations below one node, and a merge makes
a branching node.

Within a partition only components that hold neither its first nor its last conversation are
complete.  What hangs on the paths to these two is contracted to one row of sums per depth, and
one task merges these rows of all partitions.  Their number depends on the partitions and on the
turns shared at their boundaries, not on the conversations.

Defined results: turns are ordered by ``turn``, null first, then by role and text; null roles and
texts count as empty; repeated rows are repeated turns; rows without a conversation id are left
out; an empty table gives an empty result.  The digests of one conversation's turns, 24 bytes each,
are held in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import cut_lineage

CONVERSATIONS_A_TASK = 50_000
_DIGEST = 16
_COLUMNS = (
    "kind string, part int, place int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved bigint, turns binary, chars array<bigint>"
)
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, _COLUMNS.split(", "))])


@dataclass
class _Run:
    """Neighbouring conversations below one node, with sums that add up when runs merge."""

    depth: int
    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    repeated: int = 0  # characters that each conversation shares with its left neighbour
    chars: np.ndarray | None = None  # characters before each depth, of any conversation of the run
    turns: bytes = b""
    ending: list[int] = field(default_factory=list)  # conversations whose last turn is this node's
    paths: list[tuple[int, int]] = field(default_factory=list)  # part and place of contracted rows of this node

    def absorb(self, other: _Run) -> None:
        self.n_convs += other.n_convs
        self.conv_id = min((i for i in (self.conv_id, other.conv_id) if i is not None), default=None)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.repeated += other.repeated
        self.chars = other.chars if self.chars is None else self.chars
        self.ending += other.ending
        self.paths += other.paths

    def as_part_of(self, depth: int) -> _Run:
        """The run as part of a node at ``depth``: itself if it is that node, else one child of it."""
        if self.depth == depth:
            return self
        return _Run(depth, self.n_convs, self.conv_id, 1, self.n_leaves or 1, self.repeated, self.chars)

    def rows(self, above: int, parent: int | None, place: int | None = None) -> Iterator[dict]:
        """The nodes from below depth ``above`` down to this one, and the conversations that end here.

        The topmost node hangs on the node of ``parent`` or on the contracted row ``place``.
        """
        for depth in range(above + 1, self.depth + 1):
            before = int(self.chars[depth - 1]) if depth else 0
            top = depth == above + 1
            yield {
                "kind": "node",
                "conv_id": self.conv_id,
                "depth": depth,
                "parent_conv_id": parent if top else self.conv_id,
                "place": place if top else None,
                "n_convs": self.n_convs,
                "n_children": self.n_children if depth == self.depth else 1,
                "n_leaves": self.n_leaves or 1,
                "saved": self.repeated - (self.n_convs - 1) * before,
            }
        for conv_id in self.ending:
            yield {"kind": "end", "conv_id": conv_id, "parent_conv_id": self.conv_id, "depth": self.depth}
        for part, at in self.paths:
            yield {"kind": "path node", "part": part, "place": at, "conv_id": self.conv_id}


def _merge(runs: list[_Run], edges: Iterable[tuple[int, int, int]]) -> Iterator[dict]:
    """Merges neighbours along ``edges`` (depth, index of the right run, repeated characters), deepest first.

    Yields the rows of every run that became a child.  Afterwards ``runs`` holds each component at
    the index of its first run.
    """
    leader = list(range(len(runs)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for depth, level in groupby(sorted(edges, key=lambda edge: -edge[0]), key=lambda edge: edge[0]):
        children: list[tuple[_Run, int]] = []
        for _, right, repeated in level:
            left, right = find(right - 1), find(right)
            children += [(runs[i], left) for i in (left, right) if runs[i].depth > depth]
            merged = runs[left].as_part_of(depth)
            merged.absorb(runs[right].as_part_of(depth))
            merged.repeated += repeated
            runs[left], leader[right] = merged, left
        # All nodes of this depth are complete now, so their ids are known.
        for child, parent in children:
            yield from child.rows(depth, runs[find(parent)].conv_id)


def _shared(a: bytes, b: bytes) -> int:
    """How many leading turns two sequences of digests have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _DIGEST
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax()) // _DIGEST


def _conversation(conv_id: int, turns: bytes, chars: np.ndarray) -> _Run:
    before = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
    return _Run(len(chars), 1, conv_id, chars=before, turns=turns, ending=[conv_id])


def _contract(runs: list[_Run], edges: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Rows of the complete nodes of a sorted partition, and its open paths as contracted rows."""
    depths = np.array([edge[0] for edge in edges], dtype=np.int64)
    # The first and the last conversation are reached over the running minima from both ends.
    to_first = depths <= np.minimum.accumulate(depths)
    to_last = depths <= np.minimum.accumulate(depths[::-1])[::-1]
    yield from _merge(runs, [edge for edge, is_open in zip(edges, to_first | to_last) if not is_open])
    open_edges = [edge for edge, is_open in zip(edges, to_first | to_last) if is_open]
    path = [runs[0]]
    for (depth, right, repeated), (next_depth, _, _) in zip(open_edges, [*open_edges[1:], (-1, 0, 0)]):
        if len(path) == 1 or path[-1].depth != depth:
            path.append(_Run(depth))
        path[-1].repeated += repeated
        if next_depth < 0:
            path.append(runs[-1])
            break
        if next_depth > depth:
            path.append(_Run(next_depth))
        node, run = path[-1], runs[right]
        if run.depth > node.depth:
            yield from run.rows(node.depth, None, len(path) - 1)
        else:
            yield {"kind": "end", "conv_id": run.conv_id, "depth": run.depth, "place": len(path) - 1}
        node.absorb(run.as_part_of(node.depth))
    for place, run in enumerate(path):
        is_end = place in (0, len(path) - 1)
        yield {
            "kind": "path",
            "place": place,
            "conv_id": run.conv_id,
            "depth": run.depth,
            "n_convs": run.n_convs,
            "n_children": run.n_children,
            "n_leaves": run.n_leaves,
            "saved": run.repeated,
            "turns": run.turns if is_end else None,
            "chars": np.diff(run.chars).tolist() if is_end else None,
        }


def _batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded length."""
    rows = iter(rows)
    while held := list(islice(rows, 50_000)):
        yield pa.RecordBatch.from_pylist(held, _SCHEMA)


def _partition_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: list[_Run] = []
    edges: list[tuple[int, int, int]] = []
    part = 0
    for batch in batches:
        for part, conv_id, turns, chars in zip(*(column.to_pylist() for column in batch.columns)):
            run = _conversation(conv_id, turns, chars)
            if runs:
                shared = _shared(runs[-1].turns, turns)
                edges.append((shared, len(runs), int(run.chars[shared])))
            if len(runs) > 1:
                runs[-1].turns = b""
            runs.append(run)
    if runs:
        yield from _batches({"part": part, **row} for row in _contract(runs, edges))


def _join_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the contracted rows of all partitions, given in order, under the root."""
    runs, edges, last = [_Run(0)], [], b""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["turns"] is None:
            sums = (row[name] for name in ("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved"))
            run = _Run(*sums, paths=[(row["part"], row["place"])])
        else:
            run = _conversation(row["conv_id"], row["turns"], row["chars"])
        if row["place"] == 0:
            shared = _shared(last, run.turns)
            edges.append((shared, len(runs), int(run.chars[shared])))
        else:
            edges.append((min(run.depth, runs[-1].depth), len(runs), 0))
        last = run.turns
        runs.append(run)
    if len(runs) > 1:
        yield from _batches(_merge(runs, edges))
        yield from _batches(runs[0].rows(-1, None))


def _sequences(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """conv_id, the digests of its turns in order, joined, and the characters of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    in_order = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))))
    found = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(in_order.alias("in_order"))
    if also is not None:
        found = also.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct().join(found, "conv_id", "left")
    return found.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join("in_order.digest", "")), F.lit(b"")).alias("turns"),
        F.coalesce(F.col("in_order.chars").cast("array<bigint>"), F.array().cast("array<bigint>")).alias("chars"),
    )


def prefix_trie(
    turns: DataFrame, also: DataFrame | None = None, conversations_a_task: int = CONVERSATIONS_A_TASK
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``also`` names further conversations by conv_id,
    which may be without turns.  A node stands for a sequence of ``depth`` leading turns.  It is
    named by its depth and the smallest id of the conversations that begin so.  Nodes have
    conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and saved_chars: how many
    characters are saved if the turns below and at this node are kept once each.  Ends have
    conv_id, node_conv_id and depth.
    """
    sequences = cut_lineage(_sequences(turns, also))
    size = sequences.agg(F.count("*").alias("rows"), F.sum(F.size("chars")).alias("turns")).first()
    parts = 1 + max(size.rows, (size.turns or 0) // 10) // conversations_a_task
    forest = cut_lineage(
        sequences.repartitionByRange(parts, "turns", "conv_id")
        .sortWithinPartitions("turns", "conv_id")
        .select(F.spark_partition_id().alias("part"), "*")
        .mapInArrow(_partition_forest, _COLUMNS)
    )
    top = cut_lineage(
        forest.filter(F.col("kind") == "path")
        .coalesce(1)
        .sortWithinPartitions("part", "place")
        .mapInArrow(_join_partitions, _COLUMNS)
    )
    paths = top.filter(F.col("kind") == "path node").select("part", "place", F.col("conv_id").alias("path_conv_id"))
    rows = forest.join(paths, ["part", "place"], "left").unionByName(
        top.withColumn("path_conv_id", F.lit(None).cast("bigint"))
    )
    above = F.coalesce("parent_conv_id", "path_conv_id")
    nodes = rows.filter(F.col("kind") == "node").select(
        "conv_id", "depth", above.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_chars"),
    )
    ends = rows.filter(F.col("kind") == "end").select("conv_id", above.alias("node_conv_id"), "depth")
    return nodes, ends
