"""Remove passages that stand in more than one place of a corpus.

Texts are cut into sentences, by the marks of their script. Where marks are
missing, words chosen by their hash end a sentence, so equal passages are cut
alike wherever they stand. Every sentence starts a run of consecutive
sentences that is long enough to be no coincidence, and ends another. Runs are
hashed and compared over the whole corpus: the first place of a run, by document
and position, stays, and the sentences of all its other places go.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import documents, free_name, text_slices
from fletch.session import materialize, ship_package

# A run has at least two sentences and this many words.
RUN_WORDS = 20
# A sentence with this many words is a run of its own.
LONG_SENTENCE = 40

# A sentence with more words lacks marks; about every sixteenth word ends it.
LONGEST_SENTENCE = 100

# Scripts without spaces between words; each of their characters counts as one.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_UNSPACED_TEXT = re.compile(f"[{_UNSPACED}。！？｡]")
_WORD = re.compile(f"[{_UNSPACED}]|[^\\s{_UNSPACED}]+")
_BREAK = re.compile(r"(?<=[.!?؟।॥։።])\s+|\s*\n\s*")
_UNSPACED_BREAK = re.compile(_BREAK.pattern + "|(?<=[。！？｡])")


def _sentences(text: str):
    """The start, end and number of words of every sentence with a word."""
    spaced = text.isascii() or not _UNSPACED_TEXT.search(text)
    starts = [0, *(m.end() for m in (_BREAK if spaced else _UNSPACED_BREAK).finditer(text))]
    for start, end in zip(starts, [*starts[1:], len(text)]):
        n = len(text[start:end].split()) if spaced else sum(1 for _ in _WORD.finditer(text, start, end))
        if n > LONGEST_SENTENCE:
            n = 0
            for word in _WORD.finditer(text, start, end):
                n += 1
                if xxhash.xxh3_64_intdigest(word[0]) % 16 == 0:
                    yield start, word.end(), n
                    start, n = word.end(), 0
        if n:
            yield start, end, n


def sentence_runs(text: str, run_words: int = RUN_WORDS, long_sentence: int = LONG_SENTENCE):
    """Runs of sentences as sorted (start, end, hash), in code points. The hash
    sees words, not the spaces between them."""
    words, digests, begins, ends = [0], [], [], []
    for start, end, n in _sentences(text):
        words.append(words[-1] + n)
        digests.append(xxhash.xxh3_64_digest(" ".join(text[start:end].split())))
        begins.append(start)
        ends.append(end)
    n = len(digests)
    runs = {(i, i) for i in range(n) if words[i + 1] - words[i] >= long_sentence}
    last = 0
    for first in range(n - 1):  # the shortest run from each sentence on
        last = max(last, first + 1)
        while last < n and words[last + 1] - words[first] < run_words:
            last += 1
        if last == n:
            break
        runs.add((first, last))
    first = 0
    for last in range(1, n):  # the shortest run up to each sentence
        while first + 1 < last and words[last + 1] - words[first + 1] >= run_words:
            first += 1
        if words[last + 1] - words[first] >= run_words:
            runs.add((first, last))
    return [(begins[a], ends[b], xxhash.xxh3_64_intdigest(b"".join(digests[a:b + 1]))) for a, b in sorted(runs)]


def corpus_runs(docs: DataFrame, key: str, text: str, run_words: int) -> DataFrame:
    """A row for each run of each text: its document, place and hash."""
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")).where("text is not null")

    def runs(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = part.column(1).to_pylist()
                found = [sentence_runs(t, run_words) for t in texts]
                of = np.repeat(np.arange(len(found)), [len(f) for f in found])
                places = np.array([run for f in found for run in f], np.uint64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(of)),
                    pa.array(np.array([len(t) for t in texts], np.int32)[of]),
                    pa.array(places[:, 0].astype(np.int32)), pa.array(places[:, 1].astype(np.int32)),
                    pa.array(places[:, 2].view(np.int64) if len(places) else np.empty(0, np.int64))],
                    names=["doc", "chars", "start", "end", "run"])

    kind = chosen.schema["doc"].dataType.simpleString()
    return chosen.mapInArrow(runs, f"doc {kind}, chars int, start int, end int, run long")


def _without(text: Column, cuts: Column) -> Column:
    """The text without the (start, end) spans, which may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    step = lambda done, cut: F.struct(
        F.greatest(done["at"], cut["end"]).alias("at"),
        F.concat(done["kept"], F.substring(text, done["at"] + 1, F.greatest(cut["start"] - done["at"], F.lit(0))))
        .alias("kept"))
    return F.aggregate(F.array_sort(cuts), start, step,
                       lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   run_words: int = RUN_WORDS) -> DataFrame:
    """All rows and columns of `docs` with repeated passages cut from the text,
    and `cut_spans`, the (start, end) of what went, in code points of the old
    text; null where nothing did.

    The first place is the one with the least key, then the least position. A
    document that only repeats others is left with an empty text. Rows with one
    key (a key that is null counts too) and texts of equal length are taken for
    one document: what they share stays in both. Null and empty texts stay."""
    runs = materialize(corpus_runs(docs, key, text, run_words), "runs")
    # read from a table, so Spark knows its size and can split the places of a frequent run over tasks
    repeated = materialize(runs.groupBy("run").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first")).where("n > 1").select("run", "first"),
        "repeated-runs")
    extra = runs.join(repeated, "run").where(~F.struct("doc", "start").eqNullSafe(F.col("first")))
    cuts = extra.groupBy("doc", "chars").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    doc, chars, spans = (free_name(docs, n) for n in ("cut_doc", "cut_chars", "cut_spans"))
    cuts = cuts.toDF(doc, chars, spans)
    joined = docs.join(cuts, docs[key].eqNullSafe(cuts[doc]) & (F.length(docs[text]) == cuts[chars]), "left")
    return joined.select(
        *[F.when(F.col(spans).isNull(), F.col(c)).otherwise(_without(F.col(c), F.col(spans))).alias(c)
          if c == text else F.col(c) for c in docs.columns], spans)


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(documents(spark, base_dir)) \
        .select("doc_id", "text", F.coalesce(F.size("cut_spans"), F.lit(0)).alias("cuts"), "cut_spans")
