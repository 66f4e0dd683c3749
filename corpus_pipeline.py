"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes all documents that its predecessor kept and its result is stored as Parquet
in the shared folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.llm import exact_dedup, mixing, packing, shingle_join, toxicity
from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table


#: How many whole texts a Python worker is given at a time; the default of 10,000 takes hundreds of megabytes.
TEXTS_AT_A_TIME = 1_000


def _in_small_batches(spark: SparkSession) -> None:
    """Lets this session send texts to Python workers in batches that they can hold beside their models."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_A_TIME:
        spark.conf.set(setting, TEXTS_AT_A_TIME)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the severity model, trained on the labelled ones, does not reject."""
    _in_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_severity(toxicity.graded_documents(docs, labels)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    _in_small_batches(spark)
    return shingle_join.keep_one_per_class(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of scarce languages repeated until the languages reach their target weights."""
    _in_small_batches(spark)
    known = mixing.labelled_languages(docs, read_table(spark, sf_dir, "labels"))
    mixture, _ = mixing.fit_mixture(docs, known, mixing.LANGUAGE_WEIGHTS, max_rate=float("inf"))
    return mixing.draw(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    _in_small_batches(spark)
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
