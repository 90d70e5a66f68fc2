"""Byte-level BPE as a transducer, with streaming decoding.

A vocabulary of ranks fixes one encoding for every string. That encoding can
be read from left to right: a sequence of tokens is the encoding exactly when
every two neighbours stay apart if encoded together. `MergeTransducer` runs
all readings of the input at once, each with the bytes since its last token
boundary, and writes a token as soon as every reading that is left agrees on
it, which is after a few bytes of lookahead. The sets of readings are the
states of a deterministic machine; they are built when input first reaches
them and dropped when there are too many.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fletch.llm.frames import documents, map_texts

# How a text is cut before merging; merges never cross these pieces. ASCII
# texts have a pattern of their own, which gives the same pieces faster.
SPLIT_PATTERN = (r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
ASCII_PATTERN = (r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+"
                 r"|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")

# Machine states, pieces and token pairs that a worker remembers before it
# starts afresh; only speed depends on them.
MAX_STATES = 200_000
MAX_PIECES = 800_000
MAX_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes one piece of text into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longer = {token[:n] for token in ranks for n in range(1, len(token))}
        self.apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((b"", -1, ()),)
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """The definition: join the neighbours of least rank until none are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        rank = self.ranks.get
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                r = rank(parts[i] + parts[i + 1])
                if r is not None and (best is None or r < best):
                    best, at = r, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are when encoded together."""
        key = (before, token)
        known = self.apart.get(key)
        if known is None:
            a, b = self.tokens.get(before, b""), self.tokens[token]
            known = self.merge(a + b) == ([a, b] if a else [b])
            if len(self.apart) >= MAX_PAIRS:
                self.apart.clear()
            self.apart[key] = known
        return known

    def _move(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build the step from a state on a byte: next state, tokens written."""
        readings, ended = [], None
        for open_bytes, last, pending in self.states[number]:
            grown = open_bytes + bytes((byte,))
            if grown in self.longer:
                readings.append((grown, last, pending))
            token = self.ranks.get(grown)
            if ended is None and token is not None and self._follows(last, token):
                ended = (b"", token, pending + (token,))
        readings.append(ended)
        shared = os.path.commonprefix([r[2] for r in readings])
        state = tuple((a, b, pending[len(shared):]) for a, b, pending in readings)
        target = self.numbers.get(state)
        if target is None:
            target = self.numbers[state] = len(self.states)
            self.states.append(state)
        self.moves[number << 8 | byte] = step = (target, tuple(shared))
        return step

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self._forget()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            step = moves.get(state << 8 | byte) or self._move(state, byte)
            state = step[0]
            if step[1]:
                out += step[1]
        # the reading that ends here is the last one of the state
        out += self.states[state][-1][2]
        return out


class Encoder(dict):
    """Texts to ids, as little-endian unsigned 32-bit integers. The dictionary
    holds the ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.machine = MergeTransducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.machine.encode(piece.encode()), "<u4").tobytes()
        if len(self) >= MAX_PIECES:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        pieces = self.split_ascii(text) if text.isascii() else self.split(text)
        return b"".join(map(self.__getitem__, pieces))


class Utf8Stream:
    """Turns token bytes that arrive in any cuts into text. The state is the
    unfinished character at the end: at most three bytes."""

    def __init__(self):
        self.rest = b""

    def feed(self, data: bytes) -> str:
        data = self.rest + data
        whole = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                needed = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                whole -= back if needed > back else 0
                break
            if lead < 0x80:
                break
        self.rest = data[whole:]
        return data[:whole].decode("utf-8", errors="replace")

    def close(self) -> str:
        rest, self.rest = self.rest, b""
        return rest.decode("utf-8", errors="replace")


def decode_stream(ids: np.ndarray, tokens: list[bytes], chunk: int = 65536):
    """Text of a sequence of ids, in pieces as they are complete."""
    stream = Utf8Stream()
    for start in range(0, len(ids), chunk):
        yield stream.feed(b"".join(map(tokens.__getitem__, ids[start:start + chunk].tolist())))
    yield stream.close()


@lru_cache(maxsize=2)
def codec(path: str) -> tuple[Encoder, list[bytes]]:
    """One codec for each worker and vocabulary; it lasts over tasks."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    # the remembered pieces and states are many small objects without cycles
    gc.set_threshold(1_000_000)
    return Encoder(ranks), tokens


def encode_texts(docs: DataFrame, keep: list[str], ranks_path: str, text: str = "text") -> DataFrame:
    """The columns `keep` and `ids`, the token ids of the whole text as
    little-endian unsigned 32-bit integers. Null and empty texts have none."""
    def step(texts: pa.Array) -> list[pa.Array]:
        encoder = codec(ranks_path)[0]
        return [pa.array([encoder.encode(t or "") for t in texts.to_pylist()], pa.binary())]

    return map_texts(docs, keep, text, "ids binary", step)


def round_trips(docs: DataFrame, keep: list[str], ranks_path: str, text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and return the columns `keep`,
    `n_tokens`, and SHA-256 digests of the ids and of the decoded bytes. One
    row for each row of `docs`; null counts as empty."""
    def step(texts: pa.Array) -> list[pa.Array]:
        encoder, tokens = codec(ranks_path)
        counts, written, read = [], [], []
        for text in texts.to_pylist():
            ids = encoder.encode(text or "")
            counts.append(len(ids) // 4)
            written.append(hashlib.sha256(ids).hexdigest())
            digest = hashlib.sha256()
            for part in decode_stream(np.frombuffer(ids, "<u4"), tokens):
                digest.update(part.encode())
            read.append(digest.hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(written), pa.array(read)]

    return map_texts(docs, keep, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", step)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document after encoding and decoding
    with the vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trips(documents(spark, base_dir), ["doc_id"], path)
