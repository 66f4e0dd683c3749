"""SimHash groups against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from logwarden.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("block", [3, 4096])
def test_groups_equal_brute_force(spark, block):
    random.seed(3)
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (905, "É é x y z"), (906, "word " * 50_000)]
    for base in range(12):
        words = [f"W{random.randrange(999)}" for _ in range(150)]
        for copy in range(12):
            rows.append((base * 20 + copy, " ".join(words)))
            words[random.randrange(150)] = "changed"
    rows += rows[-3:]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id bigint, text string, fingerprint string, bucket int")
    found = simhash.group_by_fingerprint(docs, block=block).collect()
    prints = {i: plain_fingerprint(text) for i, text in rows}
    groups = plain_groups(prints, 4)
    assert len(found) == len(rows) and 12 < len(set(groups.values())) < len(groups)
    for r in found:
        assert r.fingerprint % 2**64 == prints[r.doc_id]
        assert r.component_id == groups[r.doc_id]


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**12])
def test_partitions_miss_no_near_pair(rows):
    draw = np.random.default_rng(1)
    sample = draw.integers(0, 2**63, 500, dtype=np.uint64)
    plan = simhash.partitions(sample, rows)
    assert sorted(bit for bits, _ in plan for bit in bits) == list(range(64))
    for _ in range(2000):
        flipped = set(draw.choice(64, 4, replace=False).tolist())
        assert any(len(flipped & set(bits)) <= threshold for bits, threshold in plan)


def test_no_documents(spark):
    assert simhash.group_by_fingerprint(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
