"""Score text quality without labelled data.

Simple heuristics each report one kind of fault. None is reliable alone and
they overlap. Expectation-maximisation over the counts of all report patterns
estimates how often each heuristic speaks up on good text and on text with each
kind of fault, which gives each pattern a probability of being good text,
however common one kind of fault is. These probabilities then
serve as labels for a linear model over hashed features of the text (shapes of
character sequences and how much repeats), which also scores texts whose
faults stay below the heuristics' bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import byte_view, documents, gram_counts, map_texts, sampled, text_slices
from fletch.session import ship_package

DIMS = 2048
# Texts on which the linear model is trained, about.
TRAINING_TEXTS = 20_000
# Words among which repetition is counted, and words of a passage that does not
# recur by chance, however long the text.
WINDOW = 1000
PASSAGE = 12

# Classes of bytes: space, lower, upper, digit, sentence marks, symbols, part of other characters.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[:128] = [0 if chr(c).isspace() else 1 if chr(c).islower() else 2 if chr(c).isupper() else
                3 if chr(c).isdigit() else 4 if chr(c) in ".,;:'\"?!()-" else 5 for c in range(128)]


def _repeats(text: str) -> tuple[int, float, float]:
    """Words, share of repeated words, share of repeated runs of three. Both
    are counted within windows, as any long text uses its words again.
    Passages that come back further away count by runs too long to recur by
    chance, over the whole text."""
    words = text.split()
    n = len(words)
    if n < 3:
        return n, 0.0, 0.0
    different = runs = different_runs = 0
    for start in range(0, n, WINDOW):
        part = words[start:start + WINDOW]
        different += len(set(part))
        runs += max(len(part) - 2, 0)
        different_runs += len(set(zip(part, part[1:], part[2:])))
    far = _repeated_passages(words) if n > WINDOW else 0.0
    return n, max(1 - different / n, far), max(1 - different_runs / runs, far)


def _repeated_passages(words: list[str]) -> float:
    """Share of the runs of PASSAGE words that stood before."""
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    ends = len(words) - PASSAGE + 1
    runs = np.zeros(ends, np.uint64)
    for i in range(PASSAGE):
        runs = (runs ^ hashed[i:i + ends]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return 1 - len(np.unique(runs)) / ends


@dataclass
class Measures:
    """What the heuristics look at, an entry for each text."""
    words: np.ndarray
    repeated: np.ndarray
    repeated_runs: np.ndarray
    symbols: np.ndarray
    decorated: np.ndarray
    capitals: np.ndarray
    marks: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Measures":
        data, offsets = byte_view(texts)
        kinds = _CLASS[data]
        counts = gram_counts(kinds, offsets, 1, 3, 8)
        ink = np.maximum(counts[:, 1:].sum(axis=1), 1)
        letters = np.maximum(counts[:, 1] + counts[:, 2] + counts[:, 6], 1)
        words, repeated, runs = np.array([_repeats(t or "") for t in texts.to_pylist()], float).reshape(-1, 3).T
        symbol_ends = gram_counts(kinds, offsets, 2, 3, 64)[:, 5 << 3]
        return cls(words, repeated, runs, counts[:, 5] / ink, symbol_ends / np.maximum(words, 1), counts[:, 2] / letters, counts[:, 4] / ink,
                   gram_counts(kinds, offsets, 4, 3, DIMS))


# A heuristic is true where it reports a fault. Short texts say little about
# repetition and case.
HEURISTICS = {
    "many symbols": lambda m: m.symbols > 0.05,
    "words end in symbols": lambda m: m.decorated > 0.25,
    "mostly capitals": lambda m: (m.words >= 5) & (m.capitals > 0.6),
    "many sentence marks": lambda m: (m.words >= 5) & (m.marks > 0.25),
    "repeated runs of words": lambda m: (m.words >= 12) & (m.repeated_runs > 0.35),
    "few different words": lambda m: (m.words >= 12) & (m.repeated > 0.8),
}

# The kind of fault each heuristic looks for: symbols, letter case and marks, repetition.
KINDS = np.array([0, 0, 1, 1, 2, 2])


def patterns(measures: Measures) -> np.ndarray:
    """The reports on each text as the bits of one number."""
    return sum(faulty(measures).astype(np.int32) << i for i, faulty in enumerate(HEURISTICS.values()))


def good_probabilities(counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good text for every report pattern, from the number of
    texts with each. Texts are good or have mainly one kind of fault, and
    heuristics are taken as independent given that. At the start, text without
    a report counts as good. A heuristic speaks up on at least half of the texts
    with its kind of fault and on at most half of all others, so no kind can
    take the place of good text or of another kind. Heuristics miss faults, so
    no text is surely good."""
    n = len(HEURISTICS)
    reports = np.arange(len(counts))[:, None] >> np.arange(n) & 1
    own = np.arange(KINDS.max() + 1)[:, None] == KINDS  # kind, heuristic
    speaks = np.vstack([np.zeros(n, bool), own])
    good = np.where(reports.any(axis=1), 0.1, 0.9)
    kinds = reports @ own.T + 0.01
    share = np.vstack([good, (1 - good) * (kinds / kinds.sum(axis=1, keepdims=True)).T])  # good and each kind, pattern
    for _ in range(rounds):
        weights = counts * share
        total = weights.sum(axis=1)
        rate = np.clip((weights @ reports + 0.1) / (total[:, None] + 1),
                       np.where(speaks, 0.5, 0), np.where(speaks, 1, 0.5))
        like = np.log(total + 1)[:, None] + np.log(rate) @ reports.T + np.log(1 - rate) @ (1 - reports).T
        share = np.exp(like - like.max(axis=0))
        share /= share.sum(axis=0)
    return np.minimum(share[0], 0.99)


def features(m: Measures) -> np.ndarray:
    """Hashed shape counts on a common scale, less for texts of a few words,
    which say little; the first cells hold levels of repetition and the
    heuristics' reports."""
    found = np.sqrt(m.shapes / np.maximum(m.shapes.sum(axis=1, keepdims=True), 1))
    found *= np.minimum(m.words / 20, 1)[:, None].astype(np.float32)
    found[:, :16 + len(HEURISTICS)] = 0
    for first, share in ((0, m.repeated), (8, m.repeated_runs)):
        level = np.minimum(share * 8, 7).astype(int)
        found[np.arange(len(level)), first + level] = np.where(m.words < 12, 0, 1)
    for cell, faulty in enumerate(HEURISTICS.values(), 16):
        found[:, cell] = 3 * faulty(m)
    return found


@dataclass
class QualityModel:
    weights: np.ndarray
    good: np.ndarray  # probability by report pattern

    def score(self, measures: Measures) -> np.ndarray:
        """0 to 1; a text without words has nothing to learn from and scores 0."""
        return np.where(measures.words > 0, 1 / (1 + np.exp(-np.clip(features(measures) @ self.weights, -50, 50))), 0)


def fit(docs: DataFrame, text: str = "text", training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Reports are counted over all texts; the linear model learns from about
    `training_texts` of them. Without texts, everything counts as good."""
    texts = docs.select(F.col(text).cast("string").alias("text"))
    seen = map_texts(texts, [], "text", "reports int", lambda t: [pa.array(patterns(Measures.of(t)), pa.int32())]) \
        .groupBy("reports").count().collect()
    counts = np.zeros(1 << len(HEURISTICS))
    for reports, n in seen:
        counts[reports] = n
    good = good_probabilities(counts)
    clear = {float(good[v] > 0.5) for v, _ in seen}
    if len(clear) < 2:  # texts of one quality only: all score 0.5
        return QualityModel(np.zeros(DIMS, np.float32), good)

    def labelled(t: pa.Array) -> list[pa.Array]:
        m = Measures.of(t)
        return [pa.array(good[patterns(m)]), pa.array(list(features(m)), pa.list_(pa.float32()))]

    sample = map_texts(sampled(texts, training_texts / counts.sum()), [], "text", "good double, found array<float>",
                       labelled)
    # No intercept: a text that shows nothing is at 0.5, whatever is usual in the
    # corpus. A probability is a text that is good with that weight and poor
    # with the rest.
    rows = sample.select(array_to_vector("found").alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("as")) \
        .select("features", "as.*").where("weight > 0.001")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, fitIntercept=False, standardization=False,
                               maxIter=50).fit(rows)
    return QualityModel(model.coefficients.toArray().astype(np.float32), good)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text",
                  least: float = 0.5) -> DataFrame:
    """The columns `keep`, `quality` (0 to 1), `good_reports` (the probability
    by the heuristics alone) and `accepted` (quality of at least `least`).
    Texts without words, null ones included, have a quality of 0."""
    def step(texts: pa.Array) -> list[pa.Array]:
        m = Measures.of(texts)
        score = model.score(m).astype(float)
        return [pa.array(score), pa.array(model.good[patterns(m)]), pa.array(score >= least)]

    return map_texts(docs, keep, text, "quality double, good_reports double, accepted boolean", step)


def accepted(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text has a quality of at least `least`, as they are."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        scores = [model.score(Measures.of(part.column(0))) for part in text_slices(batch, 0)]
        return pd.Series(np.concatenate([*scores, []]) >= least)

    return docs.where(good(F.col(text).cast("string")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document and whether it is worth training on."""
    docs = documents(spark, base_dir)
    return score_quality(docs, fit(docs), ["doc_id"])
