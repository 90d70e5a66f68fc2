"""Join texts that share most of their word sequences.

A text is the set of its runs of five words (shingles). Two texts are linked if
their sets have a Jaccard similarity of at least 0.8.

Candidates come from a forest of MinHash prefix trees. In each tree a text lies
under the sequence of its minima, and texts that match in a prefix of it are
compared exactly. Matched prefixes are shortened until nearly every pair at the
threshold is expected to meet. Where many texts share the shorter prefix (a
common passage, a family of copies), shortening stops earlier, but not before
the promised recall is reached.

Copies of a text count as one text throughout. Each pair is compared under the
first prefix it shares and never written out: comparisons return, for each
text, the number of its links and the least text it is connected to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.components import connected_components
from fletch.llm.frames import documents, free_name, map_texts
from fletch.session import materialize, ship_package

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
LONGEST_PREFIX = 12
# Expected share of pairs at the threshold that are compared: promised for every
# text, and aimed at where few texts match. More alike pairs are missed far less
# often still.
RECALL = 0.999
TARGET_RECALL = 0.999999
# A prefix that more texts share is not shortened below the promised recall.
CROWD = 64
# Texts compared at a time; more under one prefix are compared block by block.
BLOCK = 2048

_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix that still brings together the wanted share of pairs."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE words, and the offsets of each text in
    them. A text of fewer words is one run; one without words has none."""
    words = [(t or "").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    flat = np.array([w for ws in words for w in ws], dtype=object)
    if not len(flat):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashed = pd.util.hash_array(flat, categorize=False)
    ends = np.cumsum(sizes)
    runs = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(ends - sizes - offsets[:-1], runs) + np.arange(offsets[-1])
    last = np.repeat(ends, runs)
    out = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE):
        at = first + i
        inside = at < last
        out = (out ^ np.where(inside, hashed[np.minimum(at, len(flat) - 1)], 0).astype(np.uint64)) * _MIX
        out ^= out >> np.uint64(29)
    return out, offsets


def prefixes(texts: list[str | None], shortest: int, longest: int, trees: int = TREES) -> list[list[int]]:
    """For each text its prefixes of `shortest` to `longest` minima, a number
    each, tree after tree. Texts without words have none."""
    found, offsets = shingles(texts)
    some = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(texts), trees, longest - shortest + 1), np.uint64)
    odd = np.random.default_rng(11).integers(0, 2 ** 63, (trees, longest), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for tree, factors in enumerate(odd):
        prefix = np.zeros(len(some), np.uint64)
        for length, factor in enumerate(factors, 1):
            scattered = found * factor
            scattered ^= scattered >> np.uint64(32)
            least = np.minimum.reduceat(scattered, offsets[some]) if len(some) else scattered
            prefix = (prefix ^ least) * _MIX + np.uint64(tree + 1)
            if length >= shortest:
                out[some, tree, length - shortest] = prefix
    has = np.diff(offsets) > 0
    return [row.ravel().tolist() if ok else [] for row, ok in zip(out.view(np.int64), has)]


def _common(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all sets with each other. Frequent members
    are counted by a matrix product, rare ones pair by pair."""
    n = len(offsets) - 1
    of = np.repeat(np.arange(n), np.diff(offsets))
    _, member, counts = np.unique(found, return_inverse=True, return_counts=True)
    frequent = counts > max(16, n // 64)
    column = np.cumsum(frequent) - 1
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(frequent.sum()), 2048):
        inside = frequent[member] & (column[member] >= start) & (column[member] < start + 2048)
        held = np.zeros((n, 2048), np.float32)
        held[of[inside], column[member[inside]] - start] = 1
        common += held @ held.T
    rare = np.flatnonzero(~frequent[member] & (counts[member] > 1))
    rare = rare[np.argsort(member[rare], kind="stable")]
    who, which = of[rare], member[rare]
    for step in range(1, int(counts[~frequent].max(initial=1))):
        same = which[step:] == which[:-step]
        np.add.at(common, (who[:-step][same], who[step:][same]), 1)
        np.add.at(common, (who[step:][same], who[:-step][same]), 1)
    return common


def compare(texts: list[str], ids: np.ndarray, copies: np.ndarray, keys: np.ndarray, tree: int,
            block: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every text (copies of the other side count each) and the least
    id of those it is connected to here. Pairs that share the prefix of an
    earlier tree are left to that tree; if there are two blocks, pairs within
    one are left to that block."""
    found, offsets = shingles(texts)
    of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    sizes = np.bincount(of[new], minlength=len(texts))
    common = _common(found[new], np.concatenate([[0], np.cumsum(sizes)]))
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    for earlier in range(tree):
        linked &= keys[:, earlier, None] != keys[:, earlier]
    if block[0] != block[-1] or len(set(block)) > 1:
        linked &= block[:, None] != block
    root = ids.copy()
    while True:  # spread the least id over links
        least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (least == root).all():
            return linked @ copies, root
        root = least


def shortened(classes: DataFrame, lengths: int, crowd: int = CROWD) -> DataFrame:
    """Replace `prefixes` (of `lengths` lengths in each tree, shortest first) by
    `keys`: for each tree the shortest prefix that at most `crowd` texts share,
    or else the longest. Texts under one prefix agree on its length, so those
    that match in the longest still match."""
    paths = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("prefixes", t * lengths + 1, lengths))
    entries = classes.select("twin", F.posexplode(paths).alias("tree", "path"))
    longer = classes.select("twin", F.lit(0).alias("tree")).limit(0)
    for length in range(lengths - 1):
        entries = entries.withColumn("prefix", F.col("path")[length])
        crowded = entries.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
        # only what lies under crowded prefixes is looked at again
        entries = materialize(entries.join(crowded, "prefix", "left_semi"), "similar-crowded")
        longer = longer.union(entries.select("twin", "tree"))
    # at most one entry for each tree and length
    longer = longer.groupBy("twin").agg(F.collect_list("tree").alias("longer"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.get(
        "prefixes", t * lengths + F.coalesce(F.size(F.filter("longer", lambda tree: tree == t)), F.lit(0))))
    return classes.join(longer, "twin", "left").withColumn("keys", keys).drop("longer", "prefixes")


def text_classes(docs: DataFrame, key: str, text: str, similarity: float, crowd: int) -> tuple[DataFrame, DataFrame]:
    """The hash of every row's text, and each different text once: the least
    key of its rows, their number, and its prefix in each tree."""
    shortest, longest = (prefix_length(similarity, recall=r) for r in (TARGET_RECALL, RECALL))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")) \
        .withColumn("twin", F.xxhash64("text"))
    sketched = map_texts(rows, ["doc", "twin"], "text", "prefixes array<long>",
                         lambda t: [pa.array(prefixes(t.to_pylist(), shortest, longest), pa.list_(pa.int64()))])
    sketched = materialize(sketched, "similar-sketches")
    worded = sketched.where(F.size("prefixes") > 0)
    classes = materialize(worded.groupBy("twin").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")), "similar-texts")
    return sketched.select("doc", "twin", (F.size("prefixes") > 0).alias("worded")), \
        materialize(shortened(classes, longest - shortest + 1, crowd), "similar-keys")


def shared_prefixes(classes: DataFrame, block: int) -> DataFrame:
    """Texts under every prefix that several share: tree, prefix, twin, and the
    pairs of blocks (i, j) in which to compare it, with its own block.

    Prefixes with the same texts are kept once. Most texts under a frequent
    prefix usually stand together under one of an earlier tree too; these, the
    settled ones, are compared with the others only."""
    entries = classes.select("twin", F.posexplode("keys").alias("tree", "prefix"))
    shared = entries.groupBy("tree", "prefix").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("twin")).alias("x"),
        F.bit_xor(F.xxhash64("twin", F.lit(1))).alias("y")).where("n > 1") \
        .groupBy("n", "x", "y").agg(F.min(F.struct("tree", "prefix")).alias("at")).select("n", "at.*")
    members = materialize(entries.join(shared, ["tree", "prefix"]), "similar-members")
    frequent = members.where(F.col("n") > block)
    # at most one entry for each tree
    own = frequent.groupBy("twin").agg(F.array_sort(F.collect_list(F.struct("tree", "prefix"))).alias("own"))
    own = own.select("twin", F.explode("own").alias("at"), F.col("own")[0].alias("earliest")) \
        .select("twin", "at.*", F.when(F.col("earliest.tree") < F.col("at.tree"), F.col("earliest")).alias("earliest"))
    usual = own.groupBy("tree", "prefix").agg(F.mode("earliest").alias("usual"))
    own = own.join(usual, ["tree", "prefix"]) \
        .withColumn("settled", F.coalesce(F.col("earliest") == F.col("usual"), F.lit(False)))
    sizes = own.groupBy("tree", "prefix").agg(F.count_if(~F.col("settled")).alias("open"),
                                              F.count_if("settled").alias("closed"))
    blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
    spread = lambda n: F.pmod(F.xxhash64("twin"), F.greatest(n, F.lit(1))).cast("int")
    split = own.join(sizes, ["tree", "prefix"]).select(
        "tree", "prefix", "twin", "settled", blocks("open").alias("open"), blocks("closed").alias("closed")) \
        .withColumn("block", F.when(F.col("settled"), F.col("open") + spread(F.col("closed"))).otherwise(spread(F.col("open"))))
    last = F.col("open") + F.col("closed") - 1
    pairs = F.when(F.col("open") == 0, F.array().cast("array<struct<i:int,j:int>>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.when(F.col("settled"), F.col("open") - 1).otherwise(last)),
        lambda other: F.struct(F.least(other, "block").cast("int").alias("i"), F.greatest(other, "block").cast("int").alias("j"))))
    split = split.select("tree", "prefix", "twin", "block", F.explode(pairs).alias("pair"))
    whole = members.where(F.col("n") <= block).select(
        "tree", "prefix", "twin", F.lit(0).alias("block"), F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")).alias("pair"))
    return whole.union(split).select("tree", "prefix", "twin", "block", "pair.*")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                  block: int = BLOCK, crowd: int = CROWD) -> DataFrame:
    """One row for each row of `docs`: the key, `class_id` (the least key among
    the texts it is linked to, directly or through others), `n_links` (rows
    with a linked text, copies included) and `twin` (a 64-bit hash of the text;
    equal texts are copies). Texts without words, and null, have no links and
    are a class of their own. Other columns of `docs` are not read."""
    ship_package(docs.sparkSession)
    rows, classes = text_classes(docs, key, text, similarity, crowd)
    places = materialize(shared_prefixes(classes, block), "similar-places")
    wanted = classes.join(places.select("twin").distinct(), "twin")
    # each text once, from the row that stands for its copies
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")) \
        .withColumn("twin", F.xxhash64("text")).alias("d") \
        .join(wanted.alias("w"), (F.col("d.twin") == F.col("w.twin")) & F.col("d.doc").eqNullSafe(F.col("w.first"))) \
        .select("w.twin", "d.doc", "copies", "keys", "d.text").dropDuplicates(["twin", "doc"]).drop("doc")

    def links(group: pa.Table) -> pa.Table:
        ids = group["twin"].to_numpy()
        block = group["block"].to_numpy()
        pair = (group["i"][0].as_py(), group["j"][0].as_py())
        n, root = compare(group["text"].to_pylist(), ids, group["copies"].to_numpy(),
                          np.array(group["keys"].to_pylist()), group["tree"][0].as_py(), block, similarity) \
            if pair[0] == pair[1] or len(set(block)) > 1 else (np.zeros(len(ids), np.int64), ids)
        some = n > 0
        return pa.table({"twin": ids[some], "root": root[some], "links": n[some].astype(np.int64)})

    found = materialize(places.join(texts, "twin").groupBy("tree", "prefix", "i", "j")
                        .applyInArrow(links, "twin long, root long, links long"), "similar-links")
    linked = found.groupBy("twin").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("twin").alias("a"), F.col("root").alias("b")))
    known = classes.select("twin", "first", "copies") \
        .join(linked, "twin", "left").join(parts.withColumnRenamed("node", "twin"), "twin", "left") \
        .withColumn("root", F.coalesce("root", "twin"))
    heads = known.groupBy("root").agg(F.min("first").alias("class_id"))
    known = known.join(heads, "root").select(
        "twin", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(known, "twin", "left").select(
        F.col("doc").alias(key), F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "twin")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows and columns of `docs` without near duplicates: of every class
    the text with the least key stays. Repeated rows count as copies. Rows
    without a key are only told apart by their text: copies go, others stay."""
    found = similar_texts(docs, key, text, similarity)
    row = free_name(docs, "row_hash")
    stay = found.where(F.col(key).eqNullSafe(F.col("class_id"))).select(F.xxhash64(key, "twin").alias(row)).distinct()
    return docs.withColumn(row, F.xxhash64(F.col(key), F.xxhash64(F.col(text).cast("string")))) \
        .join(stay, row, "left_semi").dropDuplicates([row]).drop(row)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document and its number of links."""
    return similar_texts(documents(spark, base_dir)).drop("twin")
