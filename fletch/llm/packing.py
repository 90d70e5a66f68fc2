"""Pack documents into training sequences of several context sizes.

Documents are routed to tiers by length: the least context size that holds
them. Each tier opens one sequence per document and fills the gap behind it
with whole documents of shorter tiers, longest first; a gap that no document
fits gets the beginning of one, whose rest is packed on its own. Sequences
are thus full, and few documents are cut. What a task has left at its end is
cut into ever smaller powers of two, so nothing is padded there either.

Sequences of one size are dealt to step groups that hold the same number of
tokens and similar sums of squared document lengths, so that the steps of
data-parallel training take about the same time.

Every task packs the documents it reads, a bounded pool at a time: there is
no shuffle, and a lost task is repeated with the same result.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fletch.llm.bpe import SPLIT_PATTERN, codec, read_ranks
from fletch.llm.frames import documents, text_slices
from fletch.session import ship_package

TIERS = (256, 512, 1024, 2048)
END_ID = 1
# A task packs documents once it holds this many tokens.
POOL_TOKENS = 2 << 20
# Tokens of one step group.
STEP_TOKENS = 1 << 15
LONG_TEXT = 200_000


class Pool:
    """Pieces (length, serial number) waiting for a place, in order of length."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.waiting: list[tuple[int, int]] = []

    def add(self, length: int, piece: int) -> None:
        insort(self.waiting, (length, piece))

    def fill(self, room: int, below: int, cut) -> list[int]:
        """Pieces that fill `room` exactly: whole ones of at most `below`
        tokens, longest first, and one cut piece if need be."""
        taken = []
        while room and self.waiting:
            at = bisect_right(self.waiting, (min(room, below), float("inf"))) - 1
            if at >= 0:
                length, piece = self.waiting.pop(at)
            else:
                longer, whole = self.waiting.pop()
                piece, rest = cut(whole, room)
                self.add(longer - room, rest)
                length = room
            taken.append(piece)
            room -= length
        return taken

    def windows(self, cut, last: bool):
        """Full sequences as (size, pieces). Pieces that cannot fill one stay,
        unless these are the last: then sizes shrink to powers of two."""
        total = sum(length for length, _ in self.waiting)
        while total >= self.tiers[-1]:
            length, first = self.waiting.pop()
            size = next(t for t in self.tiers if t >= length)
            shorter = max([t for t in self.tiers if t < size], default=size)
            yield size, [first, *self.fill(size - length, shorter, cut)]
            total -= size
        while last and total:
            size = 1 << total.bit_length() - 1
            yield size, self.fill(size, size, cut)
            total -= size


class Packer:
    """Packs the documents of one task."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_number: int):
        self.pool = Pool(tiers)
        self.step_tokens = step_tokens
        self.pieces: dict[int, tuple[int, int, np.ndarray]] = {}  # row, start, ids
        self.documents: list[tuple[object, int]] = []
        self.serial = 0
        self.sequence = self.group = first_number

    def _keep(self, row: int, start: int, ids: np.ndarray) -> int:
        self.serial += 1
        self.pieces[self.serial] = (row, start, ids)
        return self.serial

    def _cut(self, piece: int, at: int) -> tuple[int, int]:
        row, start, ids = self.pieces.pop(piece)
        return self._keep(row, start, ids[:at]), self._keep(row, start + at, ids[at:])

    def add(self, row: int, ids: np.ndarray) -> None:
        """Queue a document; one that is longer than the largest context is
        cut into pieces of that size and a rest."""
        size = self.pool.tiers[-1]
        for start in range(0, len(ids), size):
            part = ids[start:start + size]
            self.pool.add(len(part), self._keep(row, start, part))

    def pack(self, last: bool) -> list[tuple]:
        """Rows (row, start, ids, sequence, offset, size, step group)."""
        by_size: dict[int, list[list[int]]] = {}
        for size, pieces in self.pool.windows(self._cut, last):
            by_size.setdefault(size, []).append(pieces)
        out = []
        for size, windows in by_size.items():
            windows.sort(key=lambda w: -sum(len(self.pieces[p][2]) ** 2 for p in w))
            groups = -(-len(windows) * size // self.step_tokens)
            for i, window in enumerate(windows):
                turn, at = divmod(i, groups)
                group = self.group + (at if turn % 2 == 0 else groups - 1 - at)
                offset = 0
                for piece in window:
                    row, start, ids = self.pieces.pop(piece)
                    out.append((row, start, ids, self.sequence, offset, size, group))
                    offset += len(ids)
                self.sequence += 1
            self.group += groups
        return out


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """Ids of a document and its end. The library's splitter recurses over
    white space, so very long texts go through the transducer."""
    if len(text) > LONG_TEXT:
        ids = np.frombuffer(codec(ranks_path)[0].encode(text), "<u4")
    else:
        ids = _encoding(ranks_path).encode_ordinary(text)
    return np.array([*ids, END_ID], "<u4")


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path),
                             special_tokens={})


def pack_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
                   tiers: tuple[int, ...] = TIERS, pool_tokens: int = POOL_TOKENS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence: the key, `start`
    (tokens of the document before it), `ids` (little-endian unsigned 32-bit
    integers), `doc_tokens`, `sequence_id`, `offset` in the sequence,
    `context` (the sequence's size) and `step_group`. A document is its tokens
    and an end id, so a null or empty text is one token. Repeated rows are
    packed each; other columns of `docs` are not read."""
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(key), F.col(text).cast("string"))
    schema = StructType([chosen.schema[0]] + StructType.fromDDL(
        "start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_group long").fields)

    def run(batches):
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 33)
        known: dict[int, tuple] = {}  # key and length of documents with waiting pieces
        held, row = 0, 0

        def packed(last):
            rows = packer.pack(last)
            keys = [known[r[0]] for r in rows]
            waiting = {p[0] for p in packer.pieces.values()}
            for gone in known.keys() - waiting:
                del known[gone]
            for at in range(0, len(rows), 4096):
                part, ids = rows[at:at + 4096], keys[at:at + 4096]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _ in ids], key_type),
                    pa.array([r[1] for r in part], pa.int64()),
                    pa.array([r[2].tobytes() for r in part], pa.binary()),
                    pa.array([n for _, n in ids], pa.int64()),
                    *(pa.array([r[i] for r in part], t)
                      for i, t in ((3, pa.int64()), (4, pa.int64()), (5, pa.int32()), (6, pa.int64())))],
                    names=schema.names)

        key_type = pa.null()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for part in text_slices(batch, 1):
                for name, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = token_ids(content or "", ranks_path)
                    known[row] = (name, len(ids))
                    packer.add(row, ids)
                    row += 1
                    held += len(ids)
                if held >= pool_tokens:
                    yield from packed(False)
                    held = sum(length for length, _ in packer.pool.waiting)
        yield from packed(True)

    return chosen.mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus packed into sequences of at most 2048 tokens, a row for each
    piece with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(documents(spark, base_dir), path)
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "context", "step_group")
