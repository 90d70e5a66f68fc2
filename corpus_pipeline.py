"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir), where docs has the columns of the
documents table, and works on all that the stage before it kept. The last one
returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm import packing, passages, personal_data, quality, similar
from fletch.llm.frames import documents, free_name
from fletch.session import materialize


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Put a new text in place, and its length where the table keeps it."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.accepted(docs, quality.fit(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of copies and near duplicates."""
    return similar.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of nothing else goes."""
    found = passages.remove_repeats(docs)
    cuts = found.columns[-1]
    found = found.where(F.col(cuts).isNull() | (F.trim("text") != ""))
    return _with_text(found, F.col("text")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    name = free_name(docs, "personal_data")
    found = personal_data.find_personal_data(docs, personal_data.fit(spark), name)
    return _with_text(found, personal_data.masked(F.col("text"), F.col(name))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
