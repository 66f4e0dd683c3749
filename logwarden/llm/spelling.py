"""Groups spelling variants of words: each word with the far more frequent word one letter away.

Words are arranged in a trie by how many letters of each of ``LETTER_GROUPS`` they have, one group
a level.  One inserted, deleted or replaced letter adds one letter to a group, takes one from a
group, or both.  So a depth-first search for the words near another may spend a surplus of one
and a deficit of one on its way down.  The words at the leaves that it reaches are verified.

The first levels of the trie are dealt over tasks: as many levels as keep every part of it
below ``PART_WORDS`` words.  A word is also sent to the parts that it can reach, if they come before its
own, so each pair meets once.

Defined results: null and empty texts have no words; a text may be of any length, as may a word;
repeated rows count as often as they occur; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.exact_dedup import fold_ascii
from logwarden.session import cut_lineage

#: Letters from A to ÿ of the Latin-1 alphabet; only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
FREQUENT = 10
#: The levels of the trie; all other letters make up a last one.
LETTER_GROUPS = ("e", "n", "t", "i", "a", "o", "r", "s", "h", "l", "d", "uk", "cg", "mbz", "pfw")
PART_WORDS = 150_000
_MOST = 14  # larger letter counts are not told apart in the trie
_WIDTH = _MOST + 3
_BRANCHES = 100_000
_PAIRS = 2_000_000
_SHORT = 24
_NEAR_WORDS = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n of all runs of letters that are long and frequent enough."""
    runs = F.regexp_extract_all(fold_ascii(F.col(text_col)), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _letters_of(level: int) -> Column:
    """How many letters of one group a word has."""
    return F.length("word") - F.length(F.translate("word", LETTER_GROUPS[level], ""))


def _earlier_parts(levels: int) -> Column:
    """The parts before a word's own that hold words near it: one letter fewer in one group, perhaps one more in a later one."""
    reached = []
    for less in range(levels):
        for more in (None, *range(less + 1, levels)):
            changes = [(-1 if at == less else 1 if at == more else 0) for at in range(levels)]
            part = F.array(*[F.get("part", F.lit(at)) + change for at, change in enumerate(changes)])
            reached.append(F.when(F.get("part", F.lit(less)) > 0, part))
    return F.array_compact(F.array(*reached))


def _dealt(words: DataFrame, part_words: int) -> DataFrame:
    """Every word with the part of the trie that it lies in, and again with each earlier part that it can reach."""
    for levels in range(1, len(LETTER_GROUPS) + 1):
        placed = words.withColumn("part", F.array(*[_letters_of(level) for level in range(levels)]))
        if placed.groupBy("part").count().agg(F.max("count")).first()[0] <= part_words:
            break
    visits = placed.select("word", "n", F.explode(_earlier_parts(levels)).alias("part"), F.lit(False).alias("lives_here"))
    return placed.select("word", "n", "part", F.lit(True).alias("lives_here")).unionByName(visits)


def _letter_table() -> np.ndarray:
    table = np.full(256, len(LETTER_GROUPS), dtype=np.int64)
    for level, letters in enumerate(LETTER_GROUPS):
        table[list(letters.encode("latin-1"))] = level
    return table


class _Trie:
    """Words by their letter counts: ``children[level]`` maps a node and a count to a node one level down."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts, node, self.children = counts[self.order], np.zeros(len(counts), dtype=np.int64), []
        for level in range(counts.shape[1]):
            branches, child = np.unique(node * _WIDTH + counts[:, level] + 1, return_inverse=True)
            children = np.full((int(node[-1]) + 1) * _WIDTH, -1, dtype=np.int32)
            children[branches] = np.arange(len(branches))
            self.children.append(children)
            node = child
        self.begins = np.searchsorted(node, np.arange(int(node[-1]) + 2))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (row of ``counts``, word) whose letter counts differ by one surplus and one deficit at most.

        Many words descend together; where they branch too widely, one part goes down first.
        """
        start = np.zeros(len(counts), dtype=np.int64)
        waiting = [(0, np.arange(len(counts)), start, start.astype(bool), start.astype(bool))]
        while waiting:
            level, row, node, surplus, deficit = waiting.pop()
            if len(row) > _BRANCHES:
                half = len(row) // 2
                waiting += [(level, *(x[part] for x in (row, node, surplus, deficit))) for part in (slice(half), slice(half, None))]
            elif level == len(self.children):
                yield from self._words(row, node)
            elif len(row):
                ways = []
                for change in (0, 1, -1):
                    child = self.children[level][node * _WIDTH + counts[row, level] + 1 + change]
                    open_way = child >= 0
                    if change:
                        open_way &= ~(surplus if change > 0 else deficit)
                    ways.append((row[open_way], child[open_way], surplus[open_way] | (change > 0), deficit[open_way] | (change < 0)))
                waiting.append((level + 1, *(np.concatenate(x) for x in zip(*ways))))

    def _words(self, row: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = self.begins[leaf + 1] - self.begins[leaf]
        ends = np.cumsum(sizes)
        first = 0
        while first < len(row):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + _PAIRS, side="right")))
            size = sizes[first:last]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield np.repeat(row[first:last], size), self.order[np.repeat(self.begins[leaf[first:last]], size) + within]
            first = last


def is_near(one: bytes, other: bytes) -> bool:
    """Whether two different words differ by exactly one inserted, deleted or replaced letter."""
    short, long = sorted((one, other), key=len)
    if len(long) - len(short) > 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


class _Letters:
    """Words as rows of bytes, once from the first letter and once from the last, to compare many pairs at a time."""

    def __init__(self, words: list[bytes]):
        self.words, self.lengths = words, np.fromiter(map(len, words), np.int64, len(words))
        self.forward = np.array([word[:_SHORT] for word in words], dtype=f"S{_SHORT}").view(np.uint8).reshape(-1, _SHORT)
        self.backward = np.array([word[: -_SHORT - 1 : -1] for word in words], dtype=f"S{_SHORT}").view(np.uint8).reshape(-1, _SHORT)
        self.begin = np.ascontiguousarray(self.forward[:, :4]).view(np.uint32).ravel() & 0xFFFFFF
        self.end = np.ascontiguousarray(self.backward[:, :4]).view(np.uint32).ravel() & 0xFFFFFF

    def near(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs are near: a word of six letters or more keeps its first three or its last three."""
        maybe = np.flatnonzero(((self.begin[one] == self.begin[other]) | (self.end[one] == self.end[other])) & (one != other))
        one, other = one[maybe], other[maybe]
        longer = np.maximum(self.lengths[one], self.lengths[other])
        left = (self.forward[one] != self.forward[other]).argmax(1)
        right = (self.backward[one] != self.backward[other]).argmax(1)
        found = (left + right + 1 >= longer) & (np.abs(self.lengths[one] - self.lengths[other]) <= 1)
        for at in np.flatnonzero(longer > _SHORT):
            found[at] = is_near(self.words[one[at]], self.words[other[at]])
        return maybe[found]


def _near_words(part: pa.Table) -> pa.Table:
    """Per word of one part of the trie and per visitor: how many words are near, and the most frequent of them."""
    part = part.sort_by("word")
    visitor = ~part["lives_here"].to_numpy()
    here = np.flatnonzero(~visitor)
    if not len(here):
        return _NEAR_WORDS.empty_table()
    letters = _Letters([word.encode("latin-1") for word in part["word"].to_pylist()])
    groups = _letter_table()[np.frombuffer(b"".join(letters.words), np.uint8)]
    levels = len(LETTER_GROUPS) + 1
    counts = np.bincount(np.repeat(np.arange(len(part)) * levels, letters.lengths) + groups, minlength=len(part) * levels)
    counts = np.minimum(counts.reshape(-1, levels), _MOST)
    trie, frequency = _Trie(counts[here]), part["n"].to_numpy()
    n_near, near_n, near = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
    for word, found in trie.search(counts):
        found = here[found]
        pairs = letters.near(word, found)
        word, found = word[pairs], found[pairs]
        visits = visitor[word]
        word, found = np.concatenate([word, found[visits]]), np.concatenate([found, word[visits]])
        np.add.at(n_near, word, 1)
        # Later entries win, so the most frequent word comes last, of equally frequent ones the first by letters.
        order = np.lexsort((-found, frequency[found]))
        word, found = word[order], found[order]
        last = len(word) - 1 - np.unique(word[::-1], return_index=True)[1]
        word, found = word[last], found[last]
        better = (frequency[found] > near_n[word]) | ((frequency[found] == near_n[word]) & (found < near[word]))
        near_n[word[better]], near[word[better]] = frequency[found[better]], found[better]
    found = np.flatnonzero(n_near)
    columns = [part["word"].take(found), n_near[found], near_n[found], part["word"].take(near[found])]
    return pa.table(columns, schema=_NEAR_WORDS)


def _roots(forms: DataFrame) -> DataFrame:
    """word and the end of its chain of forms; a form is ``FREQUENT`` times as frequent, so chains are short."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, frequent: int = FREQUENT, part_words: int = PART_WORDS) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and form_n.

    ``form`` is the most frequent near word, if it is at least ``frequent`` times as frequent, and
    ``root`` the last word on the way from form to form.  Words are distinct and of Latin-1 letters.
    """
    words = cut_lineage(words.select("word", "n"))
    if words.isEmpty():
        nothing = F.lit(None).cast("string")
        return words.select("word", nothing.alias("form"), nothing.alias("root"), "n", F.col("n").alias("n_near"), F.col("n").alias("form_n"))
    found = (
        _dealt(words, part_words)
        .groupBy("part")
        .applyInArrow(_near_words, "word string, n_near bigint, near_n bigint, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    )
    form_n = -F.col("best")["col1"]
    is_form = form_n >= frequent * F.col("n")
    known = cut_lineage(
        words.join(found, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("best")["near"]).alias("form"),
            F.when(is_form, form_n).alias("form_n"),
        )
    )
    roots = _roots(known.filter(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
