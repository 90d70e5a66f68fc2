"""Shards for documents by a weighted hash tree of regions, racks and shards.

A document starts at the root and is drawn into one child after another until
it reaches a shard. Each child draws an exponential time from the hash of the
document's key and the child's path, divided by the weight of all shards below
it; the earliest wins. A child whose weight stays the same keeps its draws, so
a changed weight moves documents only into or out of the subtrees that hold
the change. A shard that comes in a region of its own takes documents only into
itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import documents
from fletch.llm.numbering import numbered
from fletch.session import ship_package

# Bytes that a stored document takes beside its text.
ROW_BYTES = 16


@dataclass
class Node:
    """A subtree: its own path, the weight of its shards, its children by
    name; a shard has a number and no children."""
    path: str
    weight: float = 0.0
    shard: int = -1
    children: dict = field(default_factory=dict)


def shard_tree(shards: list[tuple[str, str, int, float]]) -> Node:
    """The tree of (region, rack, shard number, weight) entries. Entries
    without a positive weight take no documents."""
    root = Node("")
    for region, rack, shard, weight in shards:
        if not weight > 0:
            continue
        node = root
        node.weight += weight
        for name in (region, rack, str(shard)):
            node = node.children.setdefault(name, Node(f"{node.path}/{name}"))
            node.weight += weight
        node.shard = shard
    if not root.children:
        raise ValueError("no shard has a positive weight")
    return root


def even_shards(count: int, racks: int = 2, per_rack: int = 5) -> list[tuple[str, str, int, float]]:
    """Shards 0 to count - 1 of equal weight, `per_rack` to a rack and `racks`
    to a region; what is left over stands in a region of its own."""
    return [(f"region{i // (racks * per_rack)}", f"rack{i // per_rack % racks}", i, 1.0) for i in range(count)]


def _times(keys: np.ndarray, node: Node) -> np.ndarray:
    """The time that a subtree draws for each key, from a mixed 64-bit hash."""
    seed = crc32(node.path.encode()) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
    x = keys ^ np.uint64(seed)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return -np.log(((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / node.weight


def drawn_shards(keys: np.ndarray, tree: Node) -> np.ndarray:
    """The shard of each key (unsigned 64-bit hashes)."""
    if not tree.children:
        return np.full(len(keys), tree.shard, np.int32)
    found = np.empty(len(keys), np.int32)
    best = np.full(len(keys), np.inf)
    winner = np.zeros(len(keys), np.int32)
    children = list(tree.children.values())
    for number, child in enumerate(children):
        times = _times(keys, child)
        earlier = times < best
        best[earlier], winner[earlier] = times[earlier], number
    for number, child in enumerate(children):
        rows = winner == number
        found[rows] = drawn_shards(keys[rows], child)
    return found


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of a key column; a null key has a shard like any other key."""
    @F.pandas_udf("int")
    def draw(hashes: pd.Series) -> pd.Series:
        return pd.Series(drawn_shards(hashes.to_numpy(np.int64).view(np.uint64), tree))

    return draw(F.xxhash64(key))


def assign_shards(rows: DataFrame, tree: Node, key: str = "doc_id", shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each row's shard, which its key alone decides, and its slot there,
    gapless from 0. Rows with the same key share a shard and have slots of
    their own. Existing columns named like the new ones are replaced."""
    ship_package(rows.sparkSession)
    rows = rows.drop(shard, slot).withColumn(shard, shard_of(F.col(key), tree))
    return numbered(rows, [F.xxhash64(key), F.col(key)], slot, within=[shard])


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size, checksum, shard (0 to 39) and slot, and the shard
    it would have if one more were added in a region of its own."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(rows, shard_tree(even_shards(40)))
    return placed.withColumn("grown_shard", shard_of(F.col("doc_id"), shard_tree(even_shards(41))))
