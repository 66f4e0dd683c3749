"""Spelling variants against brute force; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logwarden.llm import spelling


def is_near(a: str, b: str) -> bool:
    """Whether dropping one letter of the longer word, or one of both, makes them equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


@pytest.mark.parametrize("part_words", [1, 40, 150_000])
def test_variants_equal_brute_force(spark, part_words):
    random.seed(part_words)
    counts: dict[str, int] = {}
    for _ in range(40):
        word = "".join(random.choices("aeinÿétz×", k=random.randrange(7, 12)))
        for _ in range(12):
            counts[word] = random.choice([2, 3, 20, 20, 300, 4000])
            at = random.randrange(len(word))
            word = word[:at] + random.choice(["", "e", "xé", "n"]) + word[at + random.randrange(2) :]
            word = word if len(word) >= 7 else word + "aeinaei"
    counts |= {"y" * 30: 2, "y" * 31: 20, "y" * 30 + "z": 200, "ab" * 4000: 2, "ab" * 4000 + "c": 50}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = [tuple(r) for r in spelling.group_variants(words, part_words=part_words).collect()]
    expected = list(plain_variants(counts))
    assert sum(row[1] is not None for row in expected) > 20
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Weather-weather WEATHER, wÉather wéather", None, "", "short words", "É" * 100_000 + " " + "É" * 100_000, "weather7weather", "weather7weather"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    expected = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    expected = {word: n for word, n in expected.items() if len(word) >= 7 and n >= 2}
    assert dict(map(tuple, spelling.count_words(docs).collect())) == expected


def test_no_words(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
