"""Grades the toxicity of texts with a cumulative-link (ordinal) regression.

Features are the distinct words of a text and the first letters of each word (stems of
4 to 7 letters), hashed.  One weight vector serves every threshold: a text with score
``s`` exceeds grade ``k`` with probability ``sigmoid(s - threshold[k])``, thresholds
being ordered, and its expected severity is the sum of these probabilities.

Training uses at most ``TRAINING_ROWS`` labelled texts, the rows with the smallest hash
of their id.  Labels that only say toxic or not are graded first: toxic texts with more
typical words of toxic texts than half of them have get grade 2, other toxic texts grade 1.

Defined results: a null or empty text has no words and severity near 0; repeated rows
score alike; without a labelled row, or with one grade only, nothing is graded above it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.sampling import smallest_hashes
from logwarden.sources.tables import read_table

TRAINING_ROWS = 8_000
SELECTED = 2_000
STEMS = (4, 5, 6, 7)
REJECT_SEVERITY = 0.5
CACHED_WORDS = 200_000
_WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """Hashed features of one lower-case word: itself and its longer stems."""
    return [zlib.crc32(word.encode())] + [zlib.crc32(f"{word[:n]}-".encode()) for n in STEMS if len(word) > n]


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [{f for w in distinct_words(text) for f in word_features(w)} for text in batch["text"]]
        features = [np.fromiter(f, dtype=np.uint32, count=len(f)).view(np.int32) for f in found]
        yield pd.DataFrame({"grade": batch["grade"], "features": features})


@dataclass
class SeverityModel:
    """Weights of the selected features and the ordered thresholds between grades."""

    weights: dict[int, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def severity(self, score: float) -> float:
        return sum(1 / (1 + math.exp(-max(-30.0, min(30.0, score - t)))) for t in self.thresholds)


class _WordScores(dict):
    """Score of each word, worked out once per worker for the first ``CACHED_WORDS`` words."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        score = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < CACHED_WORDS:
            self[word] = score
        return score


def _select(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features whose share differs most between toxic and other texts, and all log odds."""
    is_toxic = toxic[rows]
    inside = np.bincount(features[is_toxic], minlength=features.max() + 1)
    outside = np.bincount(features[~is_toxic], minlength=features.max() + 1)
    n1, n0 = max(1, toxic.sum()), max(1, (~toxic).sum())
    odds = np.log((inside + 0.5) / (n1 + 1)) - np.log((outside + 0.5) / (n0 + 1))
    share = (inside + outside) / (n1 + n0)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
    strength = np.abs(inside / n1 - outside / n0) / spread
    return np.argsort(-strength, kind="stable")[:SELECTED], odds


def _common_features(found: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and number of every feature that at least three texts have, and those features' hashes."""
    rows = np.repeat(np.arange(len(found), dtype=np.int32), found.value_lengths().to_numpy())
    every = found.flatten().to_numpy().view(np.uint32)
    in_order = np.sort(every)
    common = np.unique(in_order[2:][in_order[2:] == in_order[:-2]])
    if not len(common):
        return rows[:0], common, rows[:0]
    number = np.minimum(np.searchsorted(common, every), len(common) - 1)
    keep = common[number] == every
    return rows[keep], common, number[keep]


def grade_binary(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from a yes-or-no label, by how many typical toxic features a text has."""
    chosen, odds = _select(rows, features, toxic)
    typical = np.zeros(len(odds), dtype=bool)
    typical[chosen[odds[chosen] > 2]] = True
    found = np.bincount(rows, weights=typical[features], minlength=len(toxic))
    return toxic.astype(int) + (toxic & (found > np.median(found[toxic])))


def fit_ordinal(
    x: np.ndarray, grades: np.ndarray, steps: int = 600, rate: float = 0.05, penalty: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient descent (Adam) on the cumulative logistic loss."""
    penalty /= len(x)
    levels = int(grades.max())
    above = (grades[:, None] > np.arange(levels)[None, :]).astype(np.float32)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    # The first threshold is free, later ones add a positive step: thresholds stay ordered.
    first = np.log(1 / share - 1)
    free = np.concatenate([first[:1], np.log(np.maximum(1e-2, np.diff(first)))])
    params = np.concatenate([np.zeros(x.shape[1]), free])
    moment, square = np.zeros_like(params), np.zeros_like(params)
    d = x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(params[d + 1 :])
        thresholds = params[d] + np.concatenate([[0.0], np.cumsum(gaps)])
        error = 1 / (1 + np.exp(-np.clip((x @ params[:d].astype(np.float32))[:, None] - thresholds, -30, 30))) - above
        by_threshold = -error.mean(0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate(
            [error.sum(1).astype(np.float32) @ x / len(x) + penalty * params[:d], tail[:1], tail[1:] * gaps]
        )
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:d], params[d] + np.concatenate([[0.0], np.cumsum(np.exp(params[d + 1 :]))])


def fit_severity(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fits the model on ``labelled`` (doc_id, text, grade 0..K), at most ``max_rows`` of its rows."""
    sample = labelled.filter(F.col("grade").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    found = (
        sample.select(F.col("grade").cast("int").alias("grade"), "text")
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
        .mapInPandas(_hashed, "grade int, features array<int>")
        .toArrow()
    )
    grades = found["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return SeverityModel()
    rows, hashes, features = _common_features(found["features"].combine_chunks())
    if not len(features):
        return SeverityModel()
    if grades.max() == 1:
        grades = grade_binary(rows, features, grades > 0)
    chosen, _ = _select(rows, features, grades > 0)
    column = np.full(len(hashes), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[features] >= 0
    x = np.zeros((len(grades), len(chosen)), dtype=np.float32)
    x[rows[used], column[features[used]]] = 1
    weights, thresholds = fit_ordinal(x, grades)
    return SeverityModel({int(f): float(w) for f, w in zip(hashes[chosen], weights)}, [float(t) for t in thresholds])


def severity_of(model: SeverityModel, text: Column) -> Column:
    """Expected severity of each text, read whole."""

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = _WordScores(model.weights)
        for texts in batches:
            yield pd.Series([model.severity(sum(map(scores.__getitem__, distinct_words(t)))) for t in texts])

    return severity(text)


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts whose expected severity reaches ``REJECT_SEVERITY``."""
    return docs.filter(severity_of(model, F.col(text_col)) < REJECT_SEVERITY)


def graded_documents(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, text and grade of at most ``max_rows`` labelled documents, graded by the ``toxic`` label."""
    grades = labels.select("doc_id", F.col("toxic").alias("grade")).filter(F.col("grade").isNotNull())
    grades = smallest_hashes(grades, "doc_id", max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(grades), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is rejected."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_severity(graded_documents(docs, read_table(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", severity_of(model, F.col("text")).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= REJECT_SEVERITY)
