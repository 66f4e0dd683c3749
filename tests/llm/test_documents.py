"""Corpus operators on small hand-made documents; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import exact_dedup, mixing, packing, quality, sampling, sharding, shingle_join, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, keep_id string, row string"


def words(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return [f"w{random.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty and null texts, a long text, a repeated row and clashing column names."""
    base = words(1, 300)
    near = [*base]
    near[100] = "changed"
    rows = [(i, " ".join(words(i + 10, 40 + i)), "en") for i in range(20)]
    rows += [(100 + i, "The SAME text É", "en") for i in range(30)] + [(200, "the same text É", "en"), (201, "the same text é", "fr")]
    rows += [(300, " ".join(base), "de"), (301, " ".join(near), "de"), (302, " ".join(base), "de")]
    rows += [(400, None, None), (401, "", "en"), (402, " ".join(words(3, 30000)), "en"), (19, " ".join(words(29, 59)), "en")]
    return spark.createDataFrame([(i, text, lang, "src", "x", "y") for i, text, lang in rows], SCHEMA)


def folded(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("support", [0.001, 0.5])
def test_copies_keep_the_largest_id(docs, support):
    rows = exact_dedup.group_copies(docs, support=support).collect()
    given = [(r.doc_id, folded(r.text)) for r in docs.collect()]
    assert len(rows) == len(given)
    by_digest = {}
    for doc_id, text in given:
        by_digest.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(doc_id)
    for r in rows:
        group = by_digest[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(group), len(group))
    kept = sorted(r.text_sha256 for r in rows if r.kept)
    assert kept == sorted(by_digest)
    left = exact_dedup.drop_copies(docs, support=support)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in by_digest.values())
    assert {(r.doc_id, r.text, r.lang) for r in left.collect()} <= {(r.doc_id, r.text, r.lang) for r in docs.collect()}


def test_copies_without_ids_leave_one_row(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (1, "b"), (1, "b"), (1, "c"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(str, exact_dedup.drop_copies(docs).select("doc_id", F.lower("text")).collect())) == sorted(
        map(str, spark.createDataFrame([(None, "a"), (1, "b"), (1, "c"), (3, "")], "doc_id bigint, `lower(text)` string").collect())
    )


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "x" * (i % 50)) for i in range(4000)] + [(5000 + i, "the same text") for i in range(2000)] + [(9999, None)]
    out = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4, ranges=64).toPandas()
    assert sorted(out["doc_id"]) == sorted(i for i, _ in rows)
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 0.02 * sizes.sum()
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert out.set_index("doc_id").loc[9999, ["size", "text_crc32"]].tolist() == [1, 0]


def test_only_texts_too_large_for_a_range_are_split_over_shards(spark):
    rows = [(i, f"text {i % 300} " * 9) for i in range(1200)] + [(5000 + i, "the same text " * 9) for i in range(900)]
    rows += [(9000, "long " * 9000), (9001, "long " * 9000)]
    out = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8, ranges=16, sample_per_range=2).toPandas()
    texts = dict(rows)
    spread = out.assign(text=out["doc_id"].map(texts)).groupby("text")["shard"].nunique()
    assert len(out) == len(rows) and set(spread[spread > 1].index) <= {"the same text " * 9, "long " * 9000}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    out = packing.pack(docs.dropDuplicates(["doc_id"]), path).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, pieces in out.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        assert pieces["length"].sum() == len(ids) == pieces["doc_tokens"].iloc[0]
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, pieces in out.sort_values("offset").groupby("sequence_id"):
        ends = pieces["offset"] + pieces["length"]
        assert ends.max() <= 4096 and pieces["offset"].tolist() == [0, *ends[:-1]]
    assert set(out["doc_id"]) == set(texts)


@pytest.mark.parametrize("text", ["It's I'LL don't!!", "J̌ ÀÉ ΣΑΣ.", "a\tb\x0bc。", "<|endoftext|> x", "EKONOMİ, SPOR SİTESİ!"])
def test_word_cache_encodes_like_the_tokenizer(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.word_encoder(path)(text), dtype="<u4").tolist() == expected


def test_word_cache_encodes_any_unicode_words_like_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    random.seed(8)
    blocks = [(0x21, 0x7F), (0x21, 0x7F), (0xC0, 0x250), (0x300, 0x370), (0x370, 0x590), (0x1E00, 0x2070), (0x3040, 0x3100), (0x1F600, 0x1F640)]
    letters = lambda: chr(random.randrange(*random.choice(blocks)))
    made = ["".join(letters() for _ in range(random.randrange(1, 7))) + random.choice(["", ",", "!?", "'"]) for _ in range(50_000)]
    plain, encode = Tokenizer.from_file(path), packing.word_encoder(path)
    expected = [e.ids for e in plain.encode_batch(made, add_special_tokens=False)]
    differ = [w for w, ids in zip(made, expected) if np.frombuffer(encode(w), dtype="<u4").tolist() != ids]
    assert differ == []


def test_cut_pieces_fill_their_slots():
    for tokens in (1, 15, 16, 17, 2047, 2049, 3000, 4095, 4096, 4097, 20000):
        pieces = packing.cut_document(tokens)
        assert sum(length for length, _ in pieces) == tokens
        assert all(length * k <= 4096 for length, k in pieces)


def test_similar_texts_match_brute_force(docs, spark):
    hashes = shingle_join._WordHashes()
    # A large class of near copies, each with one other word changed, spans several blocks.
    base = words(7, 120)
    many = [(1000 + i, " ".join([*base[:i % 120], f"new{i}", *base[i % 120 + 1 :]])) for i in range(600)]
    table = docs.select("doc_id", "text").dropDuplicates().union(spark.createDataFrame(many, "doc_id bigint, text string"))
    out = {r.doc_id: r for r in shingle_join.join_similar(table).collect()}
    sets = {r.doc_id: set(shingle_join.shingles(r.text, hashes).tolist()) for r in table.collect()}
    links = dict.fromkeys(sets, 0)
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            union = len(sets[a] | sets[b])
            if union == 0 or len(sets[a] & sets[b]) >= 0.8 * union:
                links[a] += 1
                links[b] += 1
    assert {i: r.links for i, r in out.items()} == links
    assert {out[i].class_id for i in (300, 301, 302)} == {300}
    assert len({out[i].class_id for i, _ in many}) == 1
    left = shingle_join.keep_one_per_class(docs)
    assert left.columns == docs.columns and left.filter("doc_id in (301, 302)").count() == 0


def test_signatures_hold_the_compared_hashes_only():
    found = shingle_join.shingles(" ".join(words(5, 80)), shingle_join._WordHashes())
    length = shingle_join.prefix_length(0.8, 0.9999)
    short = shingle_join.signature(found, length).reshape(shingle_join.TREES, length)
    whole = shingle_join.signature(found, shingle_join.DEPTH).reshape(shingle_join.TREES, shingle_join.DEPTH)
    assert length < shingle_join.DEPTH and (short == whole[:, :length]).all()


def graded(spark, n: int = 900):
    rows = []
    for i in range(n):
        grade = i % 4 if i % 3 == 0 else 0
        rows.append((i, " ".join([*words(i, 40), *[f"nasty{k}" for k in random.sample(range(8), 2 * grade)]]), grade))
    return spark.createDataFrame(rows, "doc_id bigint, text string, grade int")


def test_severity_grows_with_the_grade(spark):
    table = graded(spark)
    model = toxicity.fit_severity(table.filter("doc_id < 600"))
    assert len(model.thresholds) == 3 and model.thresholds == sorted(model.thresholds)
    held = table.filter("doc_id >= 600").select("grade", toxicity.severity_of(model, table["text"]).alias("s")).toPandas()
    assert (held["s"] - held["grade"]).abs().mean() < 0.5
    assert held.groupby("grade")["s"].mean().is_monotonic_increasing


def test_toxic_texts_go_and_columns_stay(docs, spark):
    model = toxicity.fit_severity(graded(spark))
    extra = spark.createDataFrame([(1, " ".join(f"nasty{k}" for k in range(8)), "en", "s", "k", "r")], SCHEMA)
    left = toxicity.drop_toxic(docs.union(extra), model)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_quality_on_held_out_texts(spark):
    rows = [(i, " ".join(words(i, 60)) if i % 5 else "spam | spam | " * 30, int(i % 5 > 0)) for i in range(900)] + [(900, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    out = quality.score_quality(table.select("doc_id", "text"), table.select("doc_id", "quality")).toPandas()
    assert len(out) == len(rows) and out["score"].between(0, 1).all()
    truth = dict((i, label) for i, _, label in rows)
    held = out[out["held_out"] & (out["doc_id"] < 900)]
    assert all(zlib.crc32(str(i).encode()) % 3 == 1 for i in held["doc_id"])
    assert (held["predicted"] == held["doc_id"].map(truth)).mean() > 0.97


def test_rates_meet_the_targets(spark):
    letters = {"en": "the and with that", "de": "der und nicht schön", "fr": "les été où dans"}
    rows = [(i, " ".join(random.choices(letters[d].split(), k=50)), d) for i in range(600) for d in [("en", "en", "de", "fr")[i % 4]]]
    table = spark.createDataFrame([*rows, (600, None, None)], "doc_id bigint, text string, domain string")
    weights = {"en": 0.2, "de": 0.4, "fr": 0.4}
    mixture, shares = mixing.fit_mixture(table, table, weights)
    found = shares.toPandas()
    p = np.array(found["shares"].tolist())
    rates = mixture.rates(p)
    reached = (rates * found["tokens"].to_numpy()) @ p
    assert np.allclose(reached / reached.sum(), [weights[d] for d in mixture.model.domains], atol=0.01)
    assert rates.min() >= 0 and rates.max() <= 1


@pytest.mark.parametrize("spanish", [0, 12])
def test_scarce_languages_leave_no_text_out(spark, spanish):
    letters = {"en": "the and with that", "de": "der und nicht schön", "es": "los niños qué muy"}
    languages = ["es"] * spanish + ["en", "en", "de"] * 396
    rows = [(i, " ".join(random.choices(letters[d].split(), k=50)), d) for i, d in enumerate(languages)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, domain string")
    mixture, _ = mixing.fit_mixture(table, table, {"en": 0.6, "de": 0.3, "es": 0.1}, max_rate=np.inf)
    drawn = mixing.draw(table, mixture)
    assert drawn.columns == table.columns
    found = drawn.toPandas()
    assert set(found["doc_id"]) == set(range(len(rows)))
    shares = found["domain"].value_counts(normalize=True)
    assert shares["en"] / shares["de"] == pytest.approx(2, rel=0.05)
    assert shares.get("es", 0) == pytest.approx(0.1 if spanish else 0, abs=0.01)


def test_drawing_rates_each_text_once(spark):
    rated = spark.sparkContext.accumulator(0)

    class Counted(mixing.Mixture):
        def rates(self, shares):
            rated.add(len(shares))
            return super().rates(shares)

    # Rates are 0, 1 and 2.5 readings, by the language that a text is surely of.
    class Known(mixing.DomainModel):
        def shares(self, texts):
            return np.array([[text == domain for domain in self.domains] for text in texts], dtype=float)

    table = spark.createDataFrame([(i, ["none", "once", "more"][i % 3]) for i in range(300)], "doc_id bigint, text string")
    mixture = Counted(Known(["none", "once", "more"]), np.inf, [np.array([1.0, 0.0, -1.5])])
    found = dict(mixing.draw(table, mixture).groupBy("text").count().collect())
    assert set(found) == {"once", "more"} and found["once"] == 100 and 200 < found["more"] < 300
    assert rated.value == 300


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.group_copies(none).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert packing.pack(none, packing.tokenizer_path()).count() == 0
    assert shingle_join.join_similar(none).count() == 0
    assert toxicity.drop_toxic(none, toxicity.SeverityModel()).count() == 0
    assert mixing.fit_mixture(none, none.withColumnRenamed("lang", "domain"), {"en": 1.0})[1].count() == 0


def test_sample_holds_the_smallest_hashes(spark):
    table = spark.range(20000).withColumnRenamed("id", "doc_id")
    in_order = [r.doc_id for r in table.selectExpr("doc_id", "xxhash64(doc_id) AS h").orderBy("h").collect()]
    for rows in (300, 15000, 30000):
        assert [r.doc_id for r in sampling.smallest_hashes(table, "doc_id", rows).collect()] == in_order[:rows]
