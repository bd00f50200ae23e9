"""Encoding text into subword pieces and back, sharing work between words.

The distinct marked words of a batch (a mark stands for the space before a
word) are sorted, which makes neighbours share their prefixes like the paths
of a trie. Going through them in order is a depth-first walk: the forward
state of every prefix, its best last piece, is kept for the next word.

The model's vocabulary was made by pair merges, and its pieces have merge ranks
rather than probabilities. So the forward step does not add up scores. It
takes the one last piece that merging would leave next to the piece before it,
which gives exactly the pieces that the merges produce.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import WordCache, add_text_columns, read_table

MARK = "▁"
#: Words whose ids a worker remembers, about 250 bytes each.
WORD_CACHE = 300_000
#: Bytes of text that are split into words at once; the words take some twenty times as much.
SLICE_BYTES = 2 << 20

_coders: dict = {}


class PieceCoder:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.openings = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.spelling = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.spelling[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.byte_ids.items():
            self.spelling[i] = bytes([byte])
        self.id_bytes = {piece: self._id_bytes(piece) for piece in self.ids}
        # no piece has one of these marks right behind a letter or digit, so words can be cut there
        joined = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalnum()}
        apart = re.escape("".join(sorted(set("!#$%&*+,-./:;=?@|~") - joined)) or "\n")
        # line ends are in no piece either
        self.word = re.compile(f"{MARK}*[^\\W_]++(?=[{apart}])|{MARK}*[^{MARK}\n]+|{MARK}+|\n")
        self.known = WordCache(self.encode_words, WORD_CACHE)
        self.fitting: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces left after merging the best neighbours again and again."""
        parts = list(text)
        while True:
            pairs = [(-self.score[p], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in self.score]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        """Merging leaves ``piece`` whole and apart from the piece ``before`` it."""
        if len(self.fitting) > WORD_CACHE:
            self.fitting.clear()
        found = self.fitting[before, piece] = self.merge(before + piece) == [p for p in (before, piece) if p]
        return found

    def _id_bytes(self, piece: str) -> bytes:
        ids = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, "<i4").tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct marked words, as 32-bit numbers."""
        out, last = {}, ""
        # for the first i characters: the last piece, where it starts, and where longer pieces may have begun
        pieces, starts, begun = [""], [0], [()]
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del pieces[shared + 1:], starts[shared + 1:], begun[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                growing, chosen = [], None
                for start in (*begun[end - 1], end - 1):
                    piece = word[start:end]
                    if piece in self.openings:
                        growing.append(start)
                    if chosen is None and (piece in self.id_bytes or start == end - 1):
                        fits = self.fitting.get((pieces[start], piece))
                        if fits or fits is None and self._fits(pieces[start], piece):
                            chosen = start
                            pieces.append(piece)
                            starts.append(start)
                begun.append(growing)
            ids, end = [], len(word)
            while end:
                ids.append(self.id_bytes.get(pieces[end]) or self._id_bytes(pieces[end]))
                end = starts[end]
            out[word], last = b"".join(reversed(ids)), word
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        ids = self.known.look_up(set(itertools.chain.from_iterable(split)))
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace")[1:]


def _coder(path: str) -> PieceCoder:
    if path not in _coders:
        _coders[path] = PieceCoder(path)
    return _coders[path]


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text's pieces.

    NULL and empty texts have none. Characters outside the vocabulary become
    their bytes. A column of that name is replaced.
    """
    def encode(texts):
        ids = _coder(model_path).encode(texts)
        ends = np.cumsum([0, *[len(i) // 4 for i in ids]]).astype("int32")
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "int32")))]

    return add_text_columns(docs, text_col, "piece_ids array<int>", encode, SLICE_BYTES)


def decode_pieces(rows: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of the ids; NULL ids give NULL.

    It equals the encoded text, but for marks (U+2581) in it, which become spaces.
    """
    decode = F.pandas_udf(lambda column: column.map(lambda ids: None if ids is None else _coder(model_path).decode(ids.tolist())), "string")
    return rows.withColumn("decoded", decode(ids_col))


def document_pieces_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = decode_pieces(encode_pieces(docs, path), path)
    whole = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), MARK, " ")
    return pieces.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", whole.alias("decodes_back"))
