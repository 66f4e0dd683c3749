"""Exact top-k search by inner product over vectors sorted by length.

Vectors are turned into whole numbers, sorted by descending length and cut into blocks;
queries are dealt into blocks too, and a task compares one block of each.  Three bounds by
Cauchy and Schwarz spare work without changing a result.  A query skips every block whose
longest vector cannot reach its present k-th score; within a block it stops at the first
vector too short for that; and a vector is dropped when its partial score over the leading
axes plus the product of the remaining lengths stays below.  The axes are rotated by a
singular value decomposition of all vectors, so that the leading ones carry most.

A first pass over the longest vectors gives each query its k-th score to beat.

Defined results: vectors that are null, empty or hold a null or non-finite component take no
part; missing trailing components count as zero; equal scores are ranked by the smaller id;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

SCALE = 1024
BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024
LEADING = 0.5
CHUNK = 1_024
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vector: Column) -> Column:
    """Each component x as floor(1024 * x), x taken as double; null for a vector that takes no part."""
    values = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound & (F.size(vector) > 0), F.transform(values, lambda x: F.floor(x * SCALE)))


def _second_moment(vectors: DataFrame, dims: int) -> np.ndarray:
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = _matrix(batch["whole"], dims)
            total += x.T @ x
        yield pd.DataFrame({"at": range(dims * dims), "value": total.ravel()})

    sums = vectors.select("whole").mapInPandas(moments, "at int, value double").groupBy("at").sum("value").collect()
    total = np.zeros(dims * dims)
    for row in sums:
        total[row[0]] = row[1]
    return total.reshape(dims, dims)


def _matrix(rows: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(rows), dims))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def search_block(
    queries: np.ndarray,
    query_ids: np.ndarray,
    least: np.ndarray,
    vectors: np.ndarray,
    vector_ids: np.ndarray,
    axes: np.ndarray,
    k: int,
) -> pd.DataFrame:
    """Up to ``k`` best vectors of a block for each query, leaving out scores below ``least``.

    ``vectors`` are sorted by descending length.  Scores are sums of whole numbers, exact in
    doubles; rounding can touch the bounds only, which are widened for it.
    """
    lead = max(1, int(len(axes) * LEADING))
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    turned, turned_queries = vectors @ axes[:, :lead], queries @ axes[:, :lead]
    rest = np.sqrt(np.maximum(0, lengths**2 - (turned**2).sum(1)))
    rest_queries = np.sqrt(np.maximum(0, query_lengths**2 - (turned_queries**2).sum(1)))
    best = np.full((len(queries), k), -np.inf)
    least = least.astype(float).copy()
    found = []
    for start in range(0, len(vectors), CHUNK):
        part = slice(start, start + CHUNK)
        alive = np.flatnonzero(query_lengths * lengths[start] * (1 + 1e-9) + 1 >= least)
        if not len(alive):
            break
        bound = turned_queries[alive] @ turned[part].T + np.outer(rest_queries[alive], rest[part])
        hopeful = bound + 1 + 1e-9 * np.outer(query_lengths[alive], lengths[part]) >= least[alive, None]
        hopeful &= query_ids[alive, None] != vector_ids[part][None, :]
        columns = np.flatnonzero(hopeful.any(0))
        if not len(columns):
            continue
        scores = np.where(hopeful[:, columns], queries[alive] @ vectors[part][columns].T, -np.inf)
        best[alive] = -np.partition(-np.concatenate([best[alive], scores], axis=1), k - 1, axis=1)[:, :k]
        least[alive] = np.maximum(least[alive], best[alive].min(1))
        q, c = np.nonzero((scores >= least[alive, None]) & (scores > -np.inf))
        found.append((alive[q], start + columns[c], scores[q, c]))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    q, v, score = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((vector_ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return pd.DataFrame({"query_id": query_ids[q[top]], "vec_id": vector_ids[v[top]], "score": score[top].astype("int64")})


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of highest inner product for every row where ``is_query`` holds, itself left out.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the whole numbers.
    """
    sound = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        whole_numbers(F.col(vector_col)).alias("whole"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).filter(F.col("whole").isNotNull() & F.col("vec_id").isNotNull())
    square = F.aggregate("whole", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    sound = cut_lineage(sound.withColumn("square", square))
    size = sound.agg(F.count("*"), F.max(F.size("whole")), F.count(F.when(F.col("is_query"), 1))).first()
    n_blocks, dims, n_groups = -(-size[0] // BLOCK_ROWS) or 1, size[1] or 1, -(-size[2] // QUERY_ROWS) or 1
    axes = np.linalg.eigh(_second_moment(sound, dims))[1][:, ::-1]
    # The block of a row is the range of lengths it was stored with.
    stored = cut_lineage(
        sound.repartitionByRange(n_blocks, F.desc("square"), "vec_id").withColumn("block", F.spark_partition_id())
    )
    group = F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int")
    queries = stored.filter("is_query").select(F.col("vec_id").alias("query_id"), "whole", "square", group.alias("group"))
    groups = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group")
    longest = [
        (row["block"], float(row["longest"]))
        for row in stored.groupBy("block").agg(F.sqrt(F.max("square")).alias("longest")).collect()
    ]

    def compare(key, asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        block = block.sort_values(["square", "vec_id"], ascending=[False, True])
        return search_block(
            _matrix(asked["whole"], dims),
            asked["query_id"].to_numpy(),
            asked["least"].to_numpy(),
            _matrix(block["whole"], dims),
            block["vec_id"].to_numpy(),
            axes,
            k,
        )

    def searched(asked: DataFrame, blocks: DataFrame) -> DataFrame:
        columns = [F.col(c).alias(c) for c in ("vec_id", "whole", "square", "block")]
        blocks = blocks.select(*columns, groups)
        pairs = asked.groupBy("group", "block").cogroup(blocks.groupBy("group", "block"))
        return pairs.applyInPandas(compare, _FOUND)

    first = min(longest, key=lambda b: (-b[1], b[0]))[0] if longest else 0
    opening = queries.withColumns({"block": F.lit(first), "least": F.lit(float("-inf"))})
    seeds = cut_lineage(searched(opening, stored.filter(F.col("block") == first)))
    to_beat = seeds.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least")
    )
    others = F.array(*[F.struct(F.lit(b).alias("block"), F.lit(at).alias("longest")) for b, at in longest if b != first])
    if len(longest) > 1:
        asked = queries.join(to_beat, "query_id", "left").withColumn(
            "least", F.coalesce("least", F.lit(float("-inf")))
        )
        asked = asked.select("*", F.inline(others)).filter(
            F.sqrt("square") * F.col("longest") * (1 + 1e-9) + 1 >= F.col("least")
        )
        seeds = seeds.union(searched(asked, stored.filter(F.col("block") != first)))
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = seeds.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
