"""From raw documents to packed training sequences.

``STAGES`` names the steps in their order. Each takes the documents that the
one before it kept and returns documents with the same columns; the last
returns the place of every piece of text in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table
from stayfunnel.llm.line_rules import clean_lines
from stayfunnel.llm.near_copies import keep_one_of_each
from stayfunnel.llm.packing import pack, tokenize_pieces
from stayfunnel.llm.personal_data import mask_personal_data
from stayfunnel.llm.repeated_passages import remove_repeats
from stayfunnel.session import fresh_dir


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the text taken from ``text`` and its length."""
    changed = {"text": F.col(text).alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return docs.select(*[changed.get(c, F.col(f"`{c}`")) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that are short, repetitive or mostly failing lines."""
    return _with_text(clean_lines(docs).where("kept"), "clean_text", docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of over 50 words that occur more than once; no document goes."""
    return _with_text(remove_repeats(docs, min_words=51), "kept_text", docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(mask_personal_data(docs), "text", docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize_pieces(docs.select("doc_id", "text"), path))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each starting from the stored result of the last."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
