"""Identify the language of texts by their nearest centroid.

A text is the normalised TF-IDF vector of its hashed three-byte sequences,
letters only and in lower case. Each language has several centroids, found by
clustering some of its labelled texts, so that a language written in different
ways (prose, lists, with or without accents) is not averaged into one point.
The closest centroid by cosine names the language; a text further from it than
nearly all training texts of that language is reported as not recognised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import byte_view, documents, gram_counts, map_texts, sampled, text_slices
from fletch.session import ship_package

DIMS = 4096
CENTROIDS = 4
# Different labelled texts clustered for each language, about; document
# frequencies are counted over all labelled texts.
TEXTS_PER_LANGUAGE = 2000
# Share of a language's training texts that lie further out than its reach.
OUTSIDE = 0.002

# ASCII letters as they are, everything else in ASCII as a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def _term_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = byte_view(pc.utf8_lower(texts.cast(pa.large_string())))
    counts = gram_counts(_LETTERS[data], offsets, 3, 8, DIMS)
    counts[:, gram_counts(np.full(3, 32, np.uint8), np.array([0, 3]), 3, 8, DIMS)[0] > 0] = 0
    return counts


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    found = _term_counts(texts) * idf
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """ln((1 + n) / (1 + texts that hold the term)) + 1 over a table with one
    column of texts. Each task sends one count per term."""
    ship_package(texts.sparkSession)

    def count(batches):
        total = np.zeros(DIMS + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                total[:DIMS] += (_term_counts(part.column(0)) > 0).sum(axis=0)
                total[DIMS] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMS + 1), pa.int32()), pa.array(total)], names=["term", "n"])

    counted = texts.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(DIMS + 1)
    for term, n in counted:
        held[term] = n
    return (np.log((1 + held[DIMS]) / (1 + held[:DIMS])) + 1).astype(np.float32)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from points far apart."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < most and nearest.min() < 0.999:
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centers = vectors[chosen]
    for _ in range(rounds):
        of = np.argmax(vectors @ centers.T, axis=1)
        sums = np.stack([vectors[of == i].sum(axis=0) for i in range(len(centers))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centers)
    return centers


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray  # one row for each centroid
    languages: list[str]  # of each centroid
    reach: np.ndarray  # least cosine at which each centroid's language is recognised

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid, and whether it is within reach."""
        vectors = _vectors(texts, self.idf)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        near = vectors @ self.centroids.T
        best = near.argmax(axis=1)
        score = near[np.arange(len(best)), best].astype(float).clip(0, 1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = [self.languages[b] if ok else "und" for b, ok in zip(best, letters)]
        return names, np.where(letters, score, 0.0), letters & (score >= self.reach[best])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from all rows with a text and a language. Languages are fitted
    side by side, each from about `texts_per_language` of its different texts:
    copies are drawn together, so they count once."""
    known = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")) \
        .where("lang is not null and text is not null")
    idf = inverse_frequencies(known.select("text"))
    sizes = {r["lang"]: r["count"] for r in known.select("lang", F.xxhash64("text")).distinct()
             .groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(idf, np.zeros((0, DIMS), np.float32), [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts_per_language / n))])

    def centers(texts: pd.DataFrame) -> pd.DataFrame:
        column = pa.array(texts["text"], pa.string())
        vectors = np.concatenate([_vectors(column[i:i + 256], idf) for i in range(0, len(column), 256)])
        found = cluster(vectors)
        reach = float(np.quantile((vectors @ found.T).max(axis=1), OUTSIDE))
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "reach": reach, "center": [c.tolist() for c in found]})

    rows = sampled(known, share[F.col("lang")]).distinct().groupBy("lang") \
        .applyInPandas(centers, "lang string, reach double, center array<float>").collect()
    rows.sort(key=lambda r: (r["lang"], r["center"]))
    return LanguageModel(idf, np.array([r["center"] for r in rows], np.float32).reshape(-1, DIMS),
                         [r["lang"] for r in rows], np.array([r["reach"] for r in rows]))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep`, `lang_pred`, `score` (cosine, 0 to 1) and
    `recognised`. Null texts and texts without a letter are `und`, score 0."""
    def step(texts: pa.Array) -> list[pa.Array]:
        names, score, near = model.predict(texts)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(near)]

    return map_texts(docs, keep, text, "lang_pred string, score double, recognised boolean", step)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents, learned from the labels of three quarters
    of them; the others are marked as held out."""
    docs = documents(spark, base_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = fit(docs.where("doc_id is not null and not held_out"))
    return identify(docs, model, ["doc_id", "held_out"])
