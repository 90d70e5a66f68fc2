"""Fingerprint documents by winnowing, with Spark expressions only.

Every run of GRAM words is hashed, and of every WINDOW consecutive hashes the
least is kept, the rightmost if several are equal, with its position. Any
passage of GRAM + WINDOW - 1 words that two texts share therefore leaves a
common hash in both, and its positions say where it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fletch.llm.frames import documents

GRAM = 4
WINDOW = 4

# Characters of scripts written without spaces (Thai, Lao, Burmese, Khmer,
# Japanese, Chinese): each counts as a word.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"

_HASH = ~0xFFFFFFFF  # upper half of a code; the lower half counts positions down


def _let(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), "")


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprint of a text as an array of codes in order of position. Texts
    of fewer words than a gram are hashed whole, texts without words by their
    characters, so that equal texts always have equal fingerprints. Null is
    the empty text."""
    text = F.coalesce(text, F.lit(""))
    # elements past the end are null, which hashes and minima leave out
    def codes(words: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))),
                             lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(gram)]))
        return F.transform(hashed, lambda h, i: h.bitwiseAND(F.lit(_HASH)).bitwiseOR(F.lit(0xFFFFFFFF) - i))

    def least(codes: Column) -> Column:
        return F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(codes) - window, F.lit(0))),
            lambda i: F.least(*[F.get(codes, i + n) for n in range(window)])))

    spoken = _let(words_of(text), lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(text)))
    return _let(_let(spoken, codes), least)


def written(codes: Column) -> Column:
    """A fingerprint as text: hash@position of each code, comma-separated."""
    return F.array_join(F.transform(codes, lambda c: F.concat(
        F.lower(F.lpad(F.hex(F.shiftrightunsigned(c, 32)), 8, "0")), F.lit("@"),
        (F.lit(0xFFFFFFFF) - c.bitwiseAND(F.lit(0xFFFFFFFF))).cast("string"))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints, 0 to 1."""
    hashes = lambda codes: F.transform(codes, lambda c: F.shiftright(c, 32))
    return _let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), lambda both:
                F.size(F.array_intersect(both["a"], both["b"])) / F.size(F.array_union(both["a"], both["b"])))


def in_order(docs: DataFrame, key: str, blocks: int) -> DataFrame:
    """Add `block`: ranges of the key with about as many rows each, found by
    binary search in the key's approximate quantiles. Null keys come first."""
    bits = max(1, (blocks - 1).bit_length())
    shares = [i / blocks for i in range(1, blocks)] or [1.0]
    bounds = docs.agg(F.percentile_approx(key, shares, 20 * blocks)).first()[0] or []
    bounds = F.lit(bounds + [2 ** 63 - 1] * (2 ** bits - len(bounds))).cast("array<long>")
    block = F.aggregate(F.lit([2 ** b for b in reversed(range(bits))]), F.lit(0),
                        lambda at, step: at + F.when(bounds[at + step - 1] < F.col(key), step).otherwise(0))
    return docs.withColumn("block", block)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, the text with its last quarter replaced by the
    beginning of the next document's, and compare both and the next document.

    Documents are in order of the key (an integer; null first), then of the
    text; the first follows the last. Other columns of `docs` are not read.
    Texts move once, in ranges of the key; each range also gets the first
    document of the range after it."""
    blocks = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")) \
        .withColumn("at", F.coalesce("id", F.lit(-2 ** 63)))
    rows = in_order(rows, "at", blocks)
    # one row for each block: few enough for one task and to broadcast
    everywhere = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = rows.groupBy("block").agg(F.min("at").alias("at")).select(
        "at", F.coalesce(F.lag("block").over(Window.orderBy("block")), F.max("block").over(everywhere)).alias("before"))
    own = F.struct("block", F.lit(False).alias("guest"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("before").alias("block"), F.lit(True).alias("guest"))))
    # fingerprints are made after the shuffle, so only texts move
    together = rows.join(F.broadcast(firsts), "at", "left") \
        .select("id", "at", "text", F.explode(places).alias("place")).select("id", "at", "text", "place.*") \
        .repartition("block").withColumn("codes", winnow(F.col("text")))
    order = Window.partitionBy("block").orderBy("guest", "at", "text")
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    return together \
        .withColumns({"next_text": F.lead("text").over(order), "next_codes": F.lead("codes").over(order)}) \
        .where("not guest") \
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), n - quarter),
                                       F.substring("next_text", F.lit(1), quarter))) \
        .withColumn("edited_codes", winnow(F.col("edited"))) \
        .select(F.col("id").alias(key), n.cast("long").alias("n_chars"), "edited", "codes", "edited_codes", "next_codes")


def winnowed_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike
    they are to each other and to the next document."""
    return compare_with_next(documents(spark, base_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("codes")).alias("fingerprint"), written(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))
