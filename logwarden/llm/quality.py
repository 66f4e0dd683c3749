"""Scores text quality by positive-unlabelled learning.

Only trusted good texts and a sample of unlabelled web text are compared, together with
an estimate of the share of good texts.  The model, a small neural network over form
features of the whole text, minimises the non-negative unbiased risk: the risk on
unlabelled text less the part owed to its good texts, which is kept from turning
negative, so that a flexible model cannot win by memorising the unlabelled sample.

Training uses at most ``TRAINING_ROWS`` texts of each kind, those with the smallest hash
of their id, and only documents outside the held-out third.

Defined results: a null or empty text has all counts zero and gets the score the model
gives such a form; repeated rows score alike; without trusted texts every score is the
class prior.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.sampling import smallest_hashes
from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

TRAINING_ROWS = 20_000
DEFAULT_PRIOR = 0.8
_SYMBOLS = re.compile(r"[#$%&*|<>{}\[\]\\^~=_+@]")
_UPPER_WORD = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{2,}\b")
_DIGITS = bytes(string.digits, "ascii")
_MARKS = b".,;:!?"


def text_features(text: str | None) -> list[float]:
    """Shares and logarithms that describe a text's form, whatever its language or subject."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    raw = text.encode("utf-8", "replace")
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    lines = text.split("\n")
    return [
        np.log1p(len(words)),
        chars / n / 10,
        distinct / n,
        np.log(n / max(1, distinct)),
        pairs / n,
        len(set(lines)) / len(lines),
        np.log1p(len(lines)) / 5,
        len(_SYMBOLS.findall(text)) / n,
        text.count("|") / n,
        (len(raw) - len(raw.translate(None, _DIGITS))) / chars * 10,
        (len(raw) - len(raw.translate(None, _MARKS))) / n,
        text.count("!") / n,
        len(_UPPER_WORD.findall(text)) / n,
        sum(map(str.istitle, words)) / n,
    ]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [text_features(t) for t in batch["text"]]})


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def standardise(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(x), self.prior)
        return 1 / (1 + np.exp(-np.clip(_forward(self.standardise(x), self.layers)[1], -30, 30)))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = layers
    hidden = np.tanh(x @ inner + inner_bias)
    return hidden, hidden @ outer + outer_bias[0]


def fit_positive_unlabelled(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 24, epochs: int = 150, batch: int = 1024
) -> QualityModel:
    """Minimises the non-negative unbiased risk with the logistic loss (Adam on mini-batches)."""
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(1), np.ones(1), [], prior)
    model = QualityModel(unlabelled.mean(0), unlabelled.std(0) + 1e-3, [], prior)
    good, unlabelled = model.standardise(good), model.standardise(unlabelled)
    random = np.random.default_rng(7)
    d = good.shape[1]
    layers = [random.normal(0, d**-0.5, (d, units)), np.zeros(units), random.normal(0, units**-0.5, units), np.zeros(1)]
    moments, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    steps = max(600, epochs * len(unlabelled) // batch // 4)
    for step in range(1, steps + 1):
        p = good[random.integers(0, len(good), batch)]
        u = unlabelled[random.integers(0, len(unlabelled), batch)]
        x = np.concatenate([p, u])
        hidden, score = _forward(x, layers)
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_bad = np.logaddexp(0, score)
        poor_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        as_good_slope = prior * (chance[:batch] - 1) / batch
        poor_slope = np.concatenate([-prior * chance[:batch], chance[batch:]]) / batch
        if poor_risk >= 0:
            slope = poor_slope
            slope[:batch] += as_good_slope
        else:
            slope = -poor_slope
        inner_slope = np.outer(slope, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ inner_slope, inner_slope.sum(0), hidden.T @ slope, np.array([slope.sum()])]
        rate = 0.01 * (1 - step / (steps + 1))
        for i, g in enumerate(slopes):
            g = g + 1e-5 * layers[i]
            moments[i] = 0.9 * moments[i] + 0.1 * g
            squares[i] = 0.999 * squares[i] + 0.001 * g**2
            layers[i] = layers[i] - rate * (moments[i] / (1 - 0.9**step)) / (
                np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8
            )
    model.layers = layers
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no label is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def _sample(features: DataFrame, rows: int) -> np.ndarray:
    found = smallest_hashes(features, "doc_id", rows).select("features").toPandas()["features"]
    return np.array(found.tolist(), dtype=float)


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1: good).  The share of
    good texts is estimated from the labelled documents outside the held-out third.
    """
    rows = docs.select("doc_id", "text")
    features = cut_lineage(
        rows.mapInPandas(_features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")
    ).withColumn("held_out", held_out(F.col("doc_id")))
    open_rows = features.filter(~F.col("held_out"))
    known = labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = known.agg(F.avg("quality")).first()[0]
    prior = DEFAULT_PRIOR if share is None else min(0.99, max(0.01, float(share)))
    trusted = open_rows.join(known.filter(F.col("quality") == 1), "doc_id", "left_semi")
    model = fit_positive_unlabelled(_sample(trusted, max_rows), _sample(open_rows, max_rows), prior)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["features"].tolist(), dtype=float)
            yield batch[["doc_id", "held_out"]].assign(score=model.score(x))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double"
    return features.mapInPandas(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
