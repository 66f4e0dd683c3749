"""Packs tokenized documents into fixed-length training sequences by harmonic classes.

A piece of ``n`` tokens belongs to the class of the smallest slot that holds it, slots
being ``capacity / k`` tokens; ``k`` pieces of a class fill one sequence.  So where a
piece goes depends only on its class and its place among that class's pieces, and no
worker needs to know another's sequences.  Documents are cut so that pieces fit their
slots closely: whole sequences first, then slot-sized pieces until what remains leaves
at most ``SLACK`` tokens of its slot empty.

The last, partly filled sequence of every class is taken apart and its pieces, less
than the sum of all ``k``, are packed by first-fit decreasing.

Defined results: a null or empty text gives the end token alone; repeated rows are
packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import gc
import os
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.session import cut_lineage
from logwarden.sources.tables import read_table

CAPACITY = 4096
SLACK = 16
END_TOKEN = 2
LANES = 512
CACHED_WORDS = 800_000
_ID_BYTES = 4
_PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, per_sequence int, lane int"
)
_PLACES = pa.schema(
    [("per_sequence", pa.int32()), ("place", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class _WordIds(dict):
    """Token ids of each word, as little-endian unsigned 32-bit numbers.

    No token of this vocabulary spans white space or joins letters to the marks after them,
    and case is dropped.  So the letters of a word and the marks at its end are encoded apart,
    once each, and remembered; after ``CACHED_WORDS`` words a worker starts anew.  Words that
    lower case itself gives marks are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        letters = word.rstrip(string.punctuation)
        # Some capitals become a letter and a mark in lower case; the mark then belongs to those after it.
        if letters != word and letters.isalpha() and (letters.isascii() or self.normalize(letters).isalpha()):
            ids = self[letters] + self[word[len(letters) :]]
        elif word.isalpha() and word.isascii():
            ids = self._ids(self.tokenize(word)) if word.islower() else self[word.lower()]
        elif word.isalpha() and (plain := self.normalize(word)) != word:
            ids = self[plain]
        elif "<|" in word:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            ids = b"".join([self._ids(self.tokenize(run)) for run, _ in self.split(self.normalize(word))])
        self[word] = ids
        return ids

    @staticmethod
    def _ids(tokens: list) -> bytes:
        return array("I", [token.id for token in tokens]).tobytes()


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """Encodes a text to its token ids, 4 bytes each; one word cache serves all tasks of a worker."""
    ids_of = _WordIds(tokenizer_file).__getitem__
    # Token objects come and go by the million; at its usual pace the collector would scan the cache all the time.
    gc.set_threshold(200_000, 50, 50)
    return lambda text: b"".join(map(ids_of, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=8)
def harmonic_slots(capacity: int = CAPACITY, slack: int = SLACK) -> list[tuple[int, int]]:
    """(slot length, slots in a sequence), longest first; neighbours differ by ``slack`` or by one in ``k``."""
    slots = [(capacity, 1)]
    while slots[-1][0] > slack:
        length, k = slots[-1]
        k += 1
        while capacity // (k + 1) >= length - slack and capacity // (k + 1) > 0:
            k += 1
        slots.append((capacity // k, k))
    return slots


def cut_document(tokens: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[tuple[int, int]]:
    """(length, pieces in a sequence) of the pieces that a document of ``tokens`` ids is cut into."""
    slots = harmonic_slots(capacity, slack)
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fits = max(i for i, (length, _) in enumerate(slots) if length >= rest)
        if slots[fits][0] - rest <= slack or fits + 1 == len(slots):
            pieces.append((rest, slots[fits][1]))
            break
        pieces.append(slots[fits + 1])
        rest -= slots[fits + 1][0]
    return pieces


def _cut_batches(
    batches: Iterator[pd.DataFrame], tokenizer_file: str, capacity: int, slack: int, end: int
) -> Iterator[pd.DataFrame]:
    encode = word_encoder(tokenizer_file)
    end_bytes = array("I", [end]).tobytes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            ids = encode(text or "") + end_bytes
            tokens, start = len(ids) // _ID_BYTES, 0
            for length, k in cut_document(tokens, capacity, slack):
                piece = ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
                lane = zlib.crc32(f"{doc_id} {start}".encode()) % LANES
                rows.append((doc_id, start, length, zlib.crc32(piece), tokens, k, lane))
                start += length
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "per_sequence", "lane"]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def _first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece, given longest first."""
    used: list[int] = []
    places = []
    for length in lengths:
        at = next((i for i, tokens in enumerate(used) if tokens + length <= capacity), len(used))
        if at == len(used):
            used.append(0)
        places.append((at, used[at]))
        used[at] += length
    return places


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    slack: int = SLACK,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    The token ids themselves stay with the documents; a writer cuts them at ``start`` and
    ``length`` and checks them by ``ids_crc32``.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
            lambda batches: _cut_batches(batches, tokenizer_file, capacity, slack, end_token), _PIECES
        )
    )
    # Places within a class run on from lane to lane: one small row per class and lane holds where each begins.
    lanes = pieces.groupBy("per_sequence", "lane").agg(F.count("*").alias("rows"))
    by_class = Window.partitionBy("per_sequence")
    lanes = lanes.select(
        "per_sequence",
        "lane",
        (F.sum("rows").over(by_class.orderBy("lane")) - F.col("rows")).alias("before"),
        F.floor(F.sum("rows").over(by_class) / F.col("per_sequence")).alias("full"),
    )
    classes = lanes.select("per_sequence", "full").distinct()
    classes = classes.withColumn(
        "first_sequence", F.sum("full").over(Window.orderBy("per_sequence")) - F.col("full")
    ).drop("full")
    in_lane = Window.partitionBy("per_sequence", "lane").orderBy("doc_id", "start", "ids_crc32")
    placed = cut_lineage(
        pieces.join(F.broadcast(lanes), ["per_sequence", "lane"])
        .join(F.broadcast(classes), "per_sequence")
        .withColumn("place", F.col("before") + F.row_number().over(in_lane) - 1)
        .withColumn("nth", F.floor(F.col("place") / F.col("per_sequence")))
        .withColumn("sequence_id", F.when(F.col("nth") < F.col("full"), F.col("first_sequence") + F.col("nth")))
        .drop("lane", "before", "full", "first_sequence", "nth")
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    full = placed.filter(F.col("sequence_id").isNotNull()).withColumn(
        "offset", F.sum("length").over(in_sequence) - F.col("length")
    )
    left = placed.filter(F.col("sequence_id").isNull())
    # Fewer than k pieces are left of each class, whatever the corpus size.
    lengths = left.select("per_sequence", "place", "length").orderBy(F.desc("length"), "per_sequence", "place").collect()
    after = placed.agg(F.max("sequence_id")).first()[0]
    after = 0 if after is None else after + 1
    places = [
        {"per_sequence": row.per_sequence, "place": row.place, "sequence_id": after + at, "offset": offset}
        for row, (at, offset) in zip(lengths, _first_fit([row.length for row in lengths], capacity))
    ]
    # As an Arrow table they reach Spark without Python workers of their own.
    last = spark.createDataFrame(pa.Table.from_pylist(places, schema=_PLACES))
    closed = left.drop("sequence_id").join(F.broadcast(last), ["per_sequence", "place"])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return full.select(*columns).unionByName(closed.select(*columns))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
