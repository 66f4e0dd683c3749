"""Exact de-duplication of texts, with very frequent texts removed before any shuffle.

Texts are equal when they are identical after lower-casing A-Z.  A Misra-Gries
summary of the text digests (Spark's ``freqItems``) names every digest that may
hold more than ``support`` of all rows; their groups are then counted exactly and
broadcast, at most ``1 / support`` rows whatever the corpus size.  Copies of those
texts are settled where they are read.  All other rows are shuffled by digest.

Defined results: a null text counts as the empty text; of equal texts the row with
the largest id stays, null ids being smallest; of repeated rows (same id, same text)
one stays; an empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

SUPPORT = 0.001


def fold_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _frequent_groups(digests: DataFrame, support: float) -> DataFrame:
    """Exact size and staying id of every group that may hold over ``support`` of all rows."""
    frequent = digests.stat.freqItems(["text_sha256"], support).first()[0] or []
    return (
        digests.filter(F.col("text_sha256").isin(frequent))
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("hot_keep_id"), F.count("*").alias("hot_size"))
    )


def _digest(text_col: str) -> Column:
    return F.sha2(fold_ascii(F.col(text_col)), 256)


def _settled() -> Column:
    """Whether a row is a copy of a frequent text and another row stays for it."""
    return F.col("hot_size").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("hot_keep_id"))


def _place() -> Column:
    """The row's place among the rows of its text, largest id first."""
    return F.row_number().over(Window.partitionBy("text_sha256").orderBy(F.col("doc_id").desc_nulls_last()))


def group_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT
) -> DataFrame:
    """One row per document with the id that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text).
    """
    digests = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("text_sha256")))
    marked = digests.join(F.broadcast(_frequent_groups(digests, support)), "text_sha256", "left")
    by_digest = Window.partitionBy("text_sha256")
    settled = marked.filter(_settled()).select(
        "doc_id",
        F.col("hot_keep_id").alias("keep_id"),
        F.col("hot_size").alias("group_size"),
        F.lit(False).alias("kept"),
        "text_sha256",
    )
    shuffled = marked.filter(~_settled()).select(
        "doc_id",
        F.coalesce("hot_keep_id", F.max("doc_id").over(by_digest)).alias("keep_id"),
        F.coalesce("hot_size", F.count("*").over(by_digest)).alias("group_size"),
        (_place() == 1).alias("kept"),
        "text_sha256",
    )
    return settled.unionByName(shuffled)


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns unchanged.

    Groups are settled on ids and digests alone.  The rows that go are then taken out of ``docs``
    where they are read, if their list is small enough for Spark to broadcast it.
    """
    copies = group_copies(docs, id_col, text_col, support).filter(~F.col("kept"))
    # A repeated row goes like any other copy, but one row with its id and text stays.
    repeats = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeats")
    going = cut_lineage(copies.select("doc_id", "text_sha256", repeats).distinct())
    rows = docs.select(F.struct("*").alias("row"), _digest(text_col).alias("digest"))
    same = rows["row"][id_col].eqNullSafe(going["doc_id"]) & (rows["digest"] == going["text_sha256"])
    left = rows.join(going, same, "left_anti").select("row.*")
    repeated = going.filter("repeats")
    if repeated.isEmpty():
        return left
    once = rows.join(repeated, same).dropDuplicates(["doc_id", "text_sha256"])
    return left.unionByName(once.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return group_copies(read_table(spark, tables_dir, "documents"))
