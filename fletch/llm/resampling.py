"""Draw documents that resemble a target collection.

Words and pairs of words are hashed into buckets. A bucket's gain is the log
ratio of its share in the target to its share in the corpus, and a document's
weight is the mean gain of its features, read from one array. Weights plus
Gumbel noise, highest first, are a draw without replacement in proportion to
the exponential of the weight.

The draw is not a sort of the corpus: the key of the last document drawn is
searched by quickselect. Each round takes random keys as pivots, counts exactly
how many keys lie before and at each, and goes on between the two pivots that
enclose the wanted one. Only the documents drawn are then sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import documents, map_texts, text_slices
from fletch.llm.numbering import numbered
from fletch.session import materialize, ship_package

# Letters A-Z in lower case; digits, letters and all bytes of other scripts
# belong to words, everything else separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Bytes of a text that are split into words at a time.
PIECE = 1 << 20
# Pivots of a selection round.
PIVOTS = 32


def feature_buckets(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all words and pairs of neighbouring words, in pieces:
    the number of words of a piece and its buckets. A pair that spans two
    pieces counts in the second."""
    text = text.translate(WORD_BYTES)
    start, previous = 0, []
    while start < len(text):
        stop = text.find(b" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        words = text[start:stop].split()
        start = stop
        if words:
            single = list(map(crc32, words))
            # a checksum goes on from that of the word before and a space
            begun = previous + list(map(crc32, repeat(b" "), single))
            pairs = list(map(crc32, words if previous else words[1:], begun))
            previous = begun[-1:]
            yield len(words), np.array(single + pairs, np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task adds up
    its own texts first."""
    ship_package(texts.sparkSession)

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                for value in part.column(0).to_pylist():
                    for _, found in feature_buckets((value or "").encode(), buckets):
                        total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int64()), "n": pa.array(total[at], pa.int64())})

    found = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its
    share in the corpus, each bucket counted once more than it occurs."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(texts: pa.Array, gains: np.ndarray) -> list[pa.Array]:
    rows = []
    for value in texts.to_pylist():
        words = features = total = 0
        for n, found in feature_buckets((value or "").encode(), len(gains)):
            words, features, total = words + n, features + len(found), total + int(gains[found].sum())
        rows.append((words, features, total // features if features else 0))
    return [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]


def noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, decided by the seed and the key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def kth_key(rows: DataFrame, key: str, k: int) -> Column:
    """The k-th smallest value (from 1) of a struct column without nulls, where
    there are at least k rows. Each round excludes its pivots at least, so it
    ends however many rows are equal."""
    kind = rows.schema[key].dataType
    value = F.col(key)
    literal = lambda pivot: F.struct(*(F.lit(v) for v in pivot)).cast(kind)
    inside, turn = rows.select(key), 0
    while True:
        turn += 1
        pivots = sorted({tuple(r[0]) for r in inside.orderBy(F.rand(turn)).limit(PIVOTS).collect()})
        counts = inside.agg(*(F.count_if(test) for p in pivots for test in (value < literal(p), value == literal(p)))) \
            .first()
        low = high = None
        passed = 0
        for pivot, less, equal in zip(pivots, counts[::2], counts[1::2]):
            if k <= less:
                high = pivot
                break
            if k <= less + equal:
                return literal(pivot)
            low, passed = pivot, less + equal
        k -= passed
        if low is not None:
            inside = inside.where(value > literal(low))
        if high is not None:
            inside = inside.where(value < literal(high))


def resample(docs: DataFrame, target: DataFrame, percent: int, key: str = "doc_id", text: str = "text",
             least_words: int = 20, buckets: int = 10000, seed: int = 7) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, in
    proportion to how much they resemble the target's texts (same text column).

    Returns one row for every document: its key, n_features, weight, score and
    rank (from 1, best first; null if not drawn). Texts that are null or have no
    words weigh 0. Equal scores go to the smaller key, null keys last; of rows
    that repeat a key, each can be drawn."""
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))
    rows = map_texts(rows, ["id", "tie"], "text", "n_words long, n_features long, weight long",
                     lambda texts: _weigh(texts, gains))
    # null keys need a value that can be compared: another row's would do, the flag before it decides
    stand_in = docs.agg(F.min(key)).first()[0]
    filled = F.col("id") if stand_in is None else F.coalesce("id", F.lit(stand_in))
    rows = rows.withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    if stand_in is None:
        place = F.struct(-F.col("score"), F.col("tie"))
    else:
        place = F.struct(-F.col("score"), F.col("id").isNull(), filled, F.col("tie"))
    rows = materialize(rows.withColumn("place", place), "weighed")
    open_rows = rows.where(F.col("n_words") >= least_words)
    wanted = open_rows.count() * percent // 100
    columns = [F.col("id").alias(key), "n_features", "weight", "score"]
    if not wanted:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (F.col("place") <= kth_key(open_rows, "place", wanted))
    # rows equal to the last one drawn may be one too many
    rank = F.when(F.col("number") < wanted, F.col("number") + 1)
    ranked = numbered(rows.where(drawn), [F.col("place")], "number").select(*columns, rank.alias("rank"))
    return ranked.union(rows.where(~drawn).select(*columns, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"), percent=25)
