"""Sharding, resampling and whitening against plain Python over small tables
with odd rows. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fletch.llm import resampling, sharding, whitening
from fletch.llm.numbering import numbered

WORDS = "river stone naïve 語彙 Arrow bow target wind 42 score ärger the of".split()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = [(i, " ".join(draw.choices(WORDS, k=draw.randrange(60)))) for i in range(200)]
    return made + [(3, "the same id again " * 9), (500, None), (501, ""), (502, "--- !!"), (None, "no id " * 20),
                   *[(600, "a row that is stored often " * 5)] * 40]


def plain_weights(texts, target, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    corpus, wanted = (Counter(b for text in part for b in features(text)[1])
                      for part in ([t for _, t in texts], target))
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((n + 1) * t))) for b, n in corpus.items()}
    for key, text in texts:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        yield key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + .5) / 2 ** 32)))


def test_resampling_equals_a_full_sort(spark, texts, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    target = ["the river of stone", "Arrow ärger", None]
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, rank int")
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25, buckets=50)
    rows = list(plain_weights(texts, target, 50))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {}
    for rank, row in enumerate(able[:len(able) * 25 // 100], 1):
        ranks.setdefault((row[0], *row[2:]), []).append(rank)
    found = found.collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter((r[0], *r[2:]) for r in rows)
    drawn = {}
    for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"]):
        drawn.setdefault(tuple(r)[:4], []).append(r["rank"])
    assert drawn == ranks


def test_words_may_span_pieces(monkeypatch):
    text = "One two, three four-five six".encode()
    whole = [n for _, found in resampling.feature_buckets(text, 1000) for n in found]
    monkeypatch.setattr(resampling, "PIECE", 4)
    parts = [n for _, found in resampling.feature_buckets(text, 1000) for n in found]
    assert sorted(whole) == sorted(parts) and len(whole) == 11


def test_resampling_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none, 25).count() == 0


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark, texts):
    docs = spark.createDataFrame(texts * 20, "doc_id long, text string").withColumn("slot", F.lit("old"))
    small, grown = (sharding.shard_tree(sharding.even_shards(n)) for n in (40, 41))
    placed = sharding.assign_shards(docs, small).withColumn("grown", sharding.shard_of(F.col("doc_id"), grown)).collect()
    assert len(placed) == len(texts) * 20
    slots = {}
    for row in placed:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.grown in (row.shard, 40)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in placed}) == len({r.doc_id for r in placed})


def test_shards_follow_weights_and_changes_stay_in_their_subtree():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 200_000).astype(np.uint64)
    shards = [("a", "1", 0, 1.0), ("a", "1", 1, 3.0), ("a", "2", 2, 2.0), ("b", "1", 3, 4.0), ("b", "2", 4, 0.0)]
    before = sharding.drawn_shards(keys, sharding.shard_tree(shards))
    assert np.allclose(np.bincount(before, minlength=5) / len(keys), [.1, .3, .2, .4, 0], atol=.005)
    # weight moves between two shards of one rack: nothing else changes
    shards[:2] = [("a", "1", 0, 2.0), ("a", "1", 1, 2.0)]
    after = sharding.drawn_shards(keys, sharding.shard_tree(shards))
    assert set(zip(before[before != after], after[before != after])) == {(1, 0)}
    with pytest.raises(ValueError):
        sharding.shard_tree(shards[4:])


def test_numbers_follow_the_order_across_ranges(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"), F.lit(1).alias("at"))
    found = numbered(rows, [F.desc("id")], "n").collect()
    assert all(r.n == 4999 - r.id for r in found)
    found = numbered(rows, [F.col("id")], "n", within=["g"]).collect()
    assert all(r.n == r.id // 3 for r in found)


def test_whitened_vectors_equal_a_dense_solution(spark):
    draw = np.random.default_rng(2)
    whole = (draw.normal(size=(300, 6)) * [50, 40, 30, 20, 10, 0] + 1000).astype(int)
    rows = [(i, v) for i, v in enumerate([*whole.tolist(), *whole[:1].tolist() * 200])]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, x array<long>"), "x", components=8)
    different = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(different.T, bias=True))
    assert model.n == len(different) and model.sums == different.sum(axis=0).tolist()
    assert len(model.eigenvalues) == 5 and np.allclose(model.eigenvalues, values[:0:-1], rtol=1e-12)
    assert np.allclose(np.abs(model.components @ vectors[:, :0:-1]), np.eye(5), atol=1e-10)
    assert model.identity_error < 1e-12
    out = whitening.whiten(spark.createDataFrame(rows[:3], "vec_id long, x array<long>"), model, "x").collect()
    assert np.allclose([r.whitened for r in out], model.apply(whole[:3]))


def test_unusable_vectors_are_left_out_of_whitening(spark):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<float>")
    kept = whitening.usable(vectors, "x")
    assert [r.vec_id for r in kept.collect()] == [6]
    assert len(whitening.fit(kept, "x", 2).eigenvalues) == 0
    assert whitening.fit(kept.limit(0), "x", 2).n == 0


@pytest.mark.parametrize("values", [[1, 1, 1, 5, 5, 9], [1, 1 + 1e-9, 1 + 2e-9, 2, 2 + 1e-12, 1e6], [0, 0, 0, 0, 0, 0]])
def test_clustered_eigenvalues(values):
    turned = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    matrix = turned @ np.diag(np.array(values, float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values), atol=1e-14 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-15 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale
