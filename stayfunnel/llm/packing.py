"""Packing tokenized documents into training sequences of a fixed length.

Documents are encoded, cut only where they are longer than a sequence, and
packed by a bounded-space online best fit: a task keeps a fixed number of open
sequences, indexed by their free space in a bitset; a piece goes where it
leaves the least room, and when a new sequence is needed while all are open,
the fullest one is closed. Pieces reach the open sequences in batches, the
longest of each batch first.
"""

from __future__ import annotations

import collections
import itertools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayfunnel.llm.common import WordCache, add_text_columns, column_index, read_table

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 2048
#: Id that ends every document.
END_ID = 1
#: Words whose ids a worker remembers (about 200 bytes each).
WORD_CACHE = 800_000
#: Pieces that are placed together, longest first.
BATCH_PIECES = 10_000

_encoders: dict = {}


LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters and the marks behind it, which tokens never join.
WORD_AND_MARKS = re.compile(f"([{LATIN_LETTERS}]+)([!#$%&()*+,./:;=?@_|~-]*)")


class WordEncoder:
    """Ids of whole texts, from a tokenizer whose tokens never cross white space.

    Most words of a text have been met before, so each distinct word is encoded
    once and its ids are remembered as bytes. Words of Latin letters go
    straight to the merge model, which skips the general text normalisation.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        letters = re.findall(f"[{LATIN_LETTERS}]", "".join(map(chr, range(256))))
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the model spells each letter's bytes.
        self.spelling = str.maketrans({c: split(c)[0][0] for c in letters})
        self.known = WordCache(self._encode_words, WORD_CACHE)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        plain = {w: w.lower() for w in words if w.isascii() and w.isalpha()}
        parts = {w: (m[1].lower(), m[2]) if (m := WORD_AND_MARKS.fullmatch(w)) else ("", w) for w in words if w not in plain}
        merge = self.tokenizer.model.tokenize
        ids = {"": b""}
        for w in {*plain.values(), *[p[0] for p in parts.values()]} - {""}:
            # the same letters with other marks behind them may have been met before
            ids[w] = self.known.young.get(w) or array("I", [t.id for t in merge(w.translate(self.spelling))]).tobytes()
        rest = list({p[1] for p in parts.values()})
        marks = {w: array("I", e.ids).tobytes()
                 for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))}
        # ids also holds the letters alone, for later words
        return ids | {w: ids[letters] for w, letters in plain.items()} | {w: ids[letters] + marks[after] for w, (letters, after) in parts.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text, in the machine's (little-endian) order."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        ids = self.known.look_up(set(itertools.chain.from_iterable(split)))
        return [b"".join(map(ids.__getitem__, words)) for words in split]


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                    sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` are the piece's token ids as little-endian 32-bit numbers. Other
    columns of ``docs`` stay, the text does not. A NULL text counts as empty;
    an empty document is its end id alone.
    """
    step = 4 * sequence_tokens

    def encode(texts):
        rows = []
        for ids in _encoder(tokenizer_path).encode(texts):
            ids += END_ID.to_bytes(4, "little")
            rows.append([{"piece": i, "start": at // 4, "length": len(ids[at:at + step]) // 4, "ids": ids[at:at + step]}
                         for i, at in enumerate(range(0, len(ids), step))])
        return [rows]

    ddl = "_pieces array<struct<piece int, start long, length long, ids binary>>"
    found = add_text_columns(docs, text_col, ddl, encode)
    taken = {"piece", "start", "length", "ids", "_pieces", text_col.lower()}
    return found.select(*[F.col(f"`{c}`") for c in found.columns if c.lower() not in taken], F.inline("_pieces"))


class OpenSequences:
    """Best fit over a fixed number of open sequences."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free = 0  # bit i: an open sequence has i tokens left
        self.at: dict[int, list[int]] = collections.defaultdict(list)
        self.open = self.begun = 0

    def _take(self, room: int) -> int:
        found = self.at[room].pop()
        if not self.at[room]:
            self.free ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, room = self.begun, self.capacity
            self.begun += 1
        left = room - length
        if left:
            self.at[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, length_col: str = "length", sequence_tokens: int = SEQUENCE_TOKENS,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Pieces are dealt over tasks by a hash, so no source or length gathers in
    one of them; adaptive execution decides how many tasks their number is
    worth. Columns named like the new ones are replaced. Lengths must lie between 1
    and ``sequence_tokens``.
    """
    rows = pieces.drop("sequence_id", "offset")
    key = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    dealt = rows.repartition(key).sortWithinPartitions(key, *[F.col(f"`{c}`") for c in rows.columns])
    schema = T.StructType(list(rows.schema) + [T.StructField("sequence_id", T.LongType()),
                                               T.StructField("offset", T.LongType())])
    at = column_index(rows, length_col)

    def place(batches):
        bins = OpenSequences(sequence_tokens, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for arrived in batches:
            for start in range(0, arrived.num_rows, BATCH_PIECES):
                batch = arrived.slice(start, BATCH_PIECES)
                lengths = batch.column(at).to_numpy(zero_copy_only=False)
                placed = np.empty((len(lengths), 2), "int64")
                for i in np.argsort(-lengths, kind="stable").tolist():
                    placed[i] = bins.place(int(lengths[i]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])], names=schema.names)

    return dealt.mapInArrow(place, schema)


def packed_sequences_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = tokenize_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
