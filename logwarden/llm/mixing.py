"""Fits document rates so that a corpus of mixed texts meets target weights per domain.

A text may belong to several domains in part.  A softmax classifier over pairs of
neighbouring bytes, trained on texts of known domain, gives each document a share in
every domain.  Each document then gets a rate, how often it is to be read: the rates
minimise the squared distance between the expected tokens per domain and the targets,
by projected gradient steps that keep every rate between 0 and ``max_rate``.  Without a
bound, texts of scarce domains are read several times and no text is left out.

A step needs only the tokens reached so far, one number per domain, and a rate follows
from a document's own shares and the steps taken.  So each step is one aggregation over
the stored shares, no rate is stored between steps, and a lost executor loses nothing.

Training uses at most ``TRAINING_ROWS`` texts, those with the smallest hash of their id.
A token is a word between white space.

Defined results: a null or empty text has no tokens and equal shares; repeated rows get
equal rates; targets of domains that hardly any text belongs to stay unmet and change no
rate; without a text of known domain all shares are equal and all rates one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.sampling import smallest_hashes
from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

TRAINING_ROWS = 8_000
BUCKETS = 1024
TOLERANCE = 1e-4
MAX_STEPS = 40
#: A domain has a supply if the texts mostly in it hold at least this part of the tokens wanted of it.
LEAST_SUPPLY = 0.02
#: Wanted share of all tokens by language.
LANGUAGE_WEIGHTS = {"de": 0.17, "en": 0.56, "es": 0.10, "fr": 0.17}


def byte_pairs(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed neighbouring byte pairs."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.int64)
    if len(raw) < 2:
        return np.zeros(BUCKETS, dtype=np.float32)
    pairs = np.bincount((raw[:-1] * 37 + raw[1:] * 101) % BUCKETS, minlength=BUCKETS)
    return np.sqrt(pairs / (len(raw) - 1)).astype(np.float32)


@dataclass
class DomainModel:
    """Softmax weights per domain."""

    domains: list[str]
    weights: np.ndarray | None = None

    def shares(self, texts: pd.Series) -> np.ndarray:
        if self.weights is None or not len(texts):
            return np.full((len(texts), len(self.domains)), 1 / len(self.domains))
        x = np.stack([byte_pairs(text) for text in texts])
        return _softmax((x @ self.weights).astype(float))


@dataclass
class Mixture:
    """A fitted mixture: domains, the gradient steps taken and the bound on rates."""

    model: DomainModel
    max_rate: float
    steps: list[np.ndarray] = field(default_factory=list)

    def rates(self, shares: np.ndarray) -> np.ndarray:
        """Each document's rate: the steps replayed on its shares, starting from one reading."""
        rates = np.full(len(shares), min(1.0, self.max_rate))
        for step in self.steps:
            rates = np.clip(rates - shares @ step, 0, self.max_rate)
        return rates


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def fit_domains(known: DataFrame, domains: list[str], max_rows: int = TRAINING_ROWS) -> DomainModel:
    """Trains the classifier on ``known`` (doc_id, text, domain), at most ``max_rows`` of its rows."""

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "x": [byte_pairs(t).tolist() for t in batch["text"]]})

    sample = known.filter(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = sample.select("domain", "text").repartition(known.sparkSession.sparkContext.defaultParallelism)
    rows = sample.mapInPandas(featurise, "domain string, x array<float>").toArrow()
    if not len(rows):
        return DomainModel(domains)
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
    truth = (rows["domain"].to_pandas().to_numpy()[:, None] == np.array(domains, dtype=object)[None, :]).astype(np.float32)
    weights = np.zeros((BUCKETS, len(domains)), dtype=np.float32)
    speed = np.zeros_like(weights)
    for _ in range(300):
        speed = 0.9 * speed - 2.0 * (x.T @ (_softmax(x @ weights) - truth) / len(x) + 1e-5 * weights)
        weights = weights + speed
    return DomainModel(domains, weights)


def _domain_shares(docs: DataFrame, model: DomainModel, id_col: str, text_col: str) -> DataFrame:
    """doc_id, tokens and shares (one per domain) of every document."""

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [len((text or "").split()) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "tokens": tokens, "shares": model.shares(batch["text"]).tolist()}
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(classify, f"doc_id {kind}, tokens bigint, shares array<double>")


def _reached(shares: DataFrame, mixture: Mixture) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens per domain: expected at the present rates, in common with each domain, and in texts mostly of the domain."""
    d = len(mixture.model.domains)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached, common, clear = np.zeros(d), np.zeros((d, d)), np.zeros(d)
        for batch in batches:
            p = np.array(batch["shares"].tolist(), dtype=float).reshape(-1, d)
            tokens = batch["tokens"].to_numpy(dtype=float)
            reached += (mixture.rates(p) * tokens) @ p
            common += (p * tokens[:, None]).T @ p
            clear += tokens @ (p > 0.5)
        yield pd.DataFrame({"at": range(d * (d + 2)), "value": np.concatenate([reached, clear, common.ravel()])})

    sums = shares.select("tokens", "shares").mapInPandas(totals, "at int, value double").groupBy("at").sum("value")
    values = np.zeros(d * (d + 2))
    for row in sums.collect():
        values[row[0]] = row[1]
    return values[:d], values[2 * d :].reshape(d, d), values[d : 2 * d]


def fit_rates(
    shares: DataFrame, model: DomainModel, weights: dict[str, float], max_rate: float, total: float | None = None
) -> Mixture:
    """Fits the rates for target ``weights``.

    ``total`` is the number of tokens wanted of the domains that have a supply; left out, it is
    the smallest at which every text is read at least once, or what the scarcest of these
    domains allows at ``max_rate``, if that is less.
    """
    mixture = Mixture(model, max_rate)
    wanted = np.array([weights[domain] for domain in model.domains])
    wanted = wanted / wanted.sum()
    reached, common, clear = _reached(shares, mixture)
    supply = common.sum(1)
    met = (clear > 0) & (clear >= LEAST_SUPPLY * wanted * supply.sum())
    if not wanted[met].sum():
        return mixture
    wanted = wanted[met] / wanted[met].sum()
    # Distances are weighted by the inverse of the tokens in common, which makes a step of length one safe.
    weigh = np.linalg.pinv(common[np.ix_(met, met)])
    if total is None:
        once, more = weigh @ supply[met], weigh @ wanted
        some = wanted > 0
        total = float(min([max(once[more > 0] / more[more > 0]), *(supply[met][some] * max_rate / wanted[some])]))
    for _ in range(MAX_STEPS):
        if np.abs(reached[met] - total * wanted).max() <= TOLERANCE * total:
            break
        step = np.zeros(len(met))
        step[met] = weigh @ (reached[met] - total * wanted)
        mixture.steps.append(step)
        reached = _reached(shares, mixture)[0]
    return mixture


def rate_of(mixture: Mixture, text: Column) -> Column:
    """The rate of each text under a fitted mixture."""

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(mixture.rates(mixture.model.shares(texts)))

    return rate(text)


def fit_mixture(
    docs: DataFrame, known: DataFrame, weights: dict[str, float], max_rate: float = 1.0
) -> tuple[Mixture, DataFrame]:
    """The fitted mixture of ``docs`` and the stored shares of every document.

    At a ``max_rate`` of one no text is repeated, so targets are met by leaving texts out.
    """
    model = fit_domains(known, sorted(weights))
    shares = cut_lineage(_domain_shares(docs, model, "doc_id", "text"))
    return fit_rates(shares, model, weights, max_rate), shares


def draw(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document as often as its rate says, a part of a reading being the chance of one more.

    The draw depends on id and text alone.
    """
    lot = F.pmod(F.xxhash64("doc_id", "text", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    readings = F.ceil(rate_of(mixture, F.col("text")) - lot).cast("int")
    # No reading gives no row. A filter on the readings would rate each text twice, in two Python workers per task.
    return docs.withColumn("_reading", F.explode(F.array_repeat(F.lit(0), readings))).drop("_reading")


def labelled_languages(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of known language: at most ``max_rows`` of the documents that annotators labelled."""
    known = smallest_hashes(labels.select("doc_id"), "doc_id", max_rows)
    rows = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return rows.join(F.broadcast(known), "doc_id", "left_semi")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, language shares and rate of every document for ``LANGUAGE_WEIGHTS``."""
    docs = read_table(spark, tables_dir, "documents")
    known = labelled_languages(docs, read_table(spark, tables_dir, "labels"))
    mixture, shares = fit_mixture(docs, known, LANGUAGE_WEIGHTS, max_rate=np.inf)

    @F.pandas_udf("double")
    def rate(rows: pd.Series) -> pd.Series:
        return pd.Series(mixture.rates(np.array(rows.tolist(), dtype=float)))

    columns = [F.col("shares")[i].alias(f"share_{domain}") for i, domain in enumerate(mixture.model.domains)]
    return shares.select("doc_id", "tokens", *columns, rate("shares").alias("rate"))
