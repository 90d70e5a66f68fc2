"""Helpers shared by the corpus operators: Arrow steps and their batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fletch.session import ship_package

# Python holds one slice of this many bytes of text at a time, whatever the
# size of the batches that arrive.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1024


def documents(spark, base_dir: str) -> DataFrame:
    """The stored corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most SLICE_ROWS rows with about `limit`
    bytes of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        stop = min(stop, start + SLICE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and the offsets of
    its rows (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def gram_counts(symbols: np.ndarray, offsets: np.ndarray, size: int, bits: int, dims: int) -> np.ndarray:
    """Counts of hashed runs of `size` symbols in every row, as a matrix of
    rows by `dims` (a power of two). Symbols have `bits` bits; no run crosses
    rows."""
    rows = len(offsets) - 1
    if len(symbols) < size:
        return np.zeros((rows, dims), np.float32)
    ends = len(symbols) - size + 1
    code = np.zeros(ends, np.uint64)
    for i in range(size):
        code = code << np.uint64(bits) | symbols[i:i + ends]
    if size * bits > dims.bit_length() - 1:
        code = code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - dims.bit_length() + 1)
    row = np.repeat(np.arange(rows), np.diff(offsets))[:ends]
    inside = np.arange(size - 1, size - 1 + ends) < offsets[row + 1]
    at = row * dims + code.astype(np.int64)
    return np.bincount(at[inside], minlength=rows * dims).reshape(rows, dims).astype(np.float32)


def sampled(docs: DataFrame, share) -> DataFrame:
    """Rows whose hash falls below `share` (a number or a column): the same
    rows however often a task runs."""
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) / float(1 << 30)
    return docs.where(spread < share)


def map_texts(docs: DataFrame, keep: list[str], text: str, fields: str,
              step: Callable[[pa.Array], list]) -> DataFrame:
    """Add columns computed from each text: `step` takes a string column and
    returns one array for each of `fields` (a DDL string). Only `keep` and
    the text reach Python, and only `keep` and the new columns come back."""
    ship_package(docs.sparkSession)
    chosen = docs.select(*keep, F.col(text).cast("string"))
    kept = chosen.select(*keep).schema
    schema = StructType(kept.fields + StructType.fromDDL(fields).fields)
    last = len(keep)
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, last):
                made = step(part.column(last))
                columns = [part.column(i) for i in range(last)] + list(made)
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return chosen.mapInArrow(run, schema)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = "_" + name
    return name
