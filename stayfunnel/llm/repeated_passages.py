"""Removing passages that occur more than once, in one text or in several.

Every byte goes that lies in a string of ``min_bytes`` bytes that also starts
somewhere else. The strings are found by a column-wise suffix construction,
which needs texts of bounded length, so the corpus is first cut into contexts:

1. In every window of ``min_bytes`` bytes the short string with the least hash
   is its anchor. Equal windows have equal anchors, at the same place.
2. An anchor that occurs once is in no repeated window. Each other occurrence
   becomes a context: the bytes of all windows that it anchors. Equal contexts
   travel as one, with the list of their places.
3. The contexts are laid side by side with their anchors in one column, and
   their suffixes are sorted column by column from the right. Each round puts
   one symbol before every suffix, which updates the order and the common
   prefixes of neighbours. A prefix of ``min_bytes`` or more is a repeat.

The comparison is exact: hashes decide only which contexts meet.

Passages can also be measured in words. The symbols are then hashes of words,
64 bits each, in place of bytes; all steps are the same.
"""

from __future__ import annotations

import collections
import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayfunnel.llm.common import column_index, read_table, small_slices, text_slices
from stayfunnel.session import fresh_dir
from stayfunnel.tables import write_table

MIN_BYTES = 400
ANCHOR_BYTES = 32
#: Contexts that are sorted together; one anchor's contexts always are.
BUNDLE = 6000
#: Words of an anchor of word windows.
ANCHOR_WORDS = 8
_POSITION_BITS = np.uint64(28)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: For each character up to the last space: is it a space, is it part of a word's spelling. All later ones are letters.
_SPACE = np.array([chr(c).isspace() for c in range(0x3001)] + [False])
_SPELLS = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x3001)] + [True])


def _hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR_BYTES bytes from each position on."""
    found, step = raw.astype("uint64") + np.uint64(1), 1
    while step < ANCHOR_BYTES:
        found = found[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (found[step:] ^ (found[step:] >> np.uint64(23)))
        step *= 2
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def find_anchors(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: text number, hash, position, first and last window start."""
    raw = np.frombuffer(b"".join(texts), "uint8")
    sizes = np.array([len(t) for t in texts], "int64")
    if len(raw) < min_bytes:
        return tuple(np.zeros(0, "int64") for _ in range(5))
    return _least_in_windows(_hashes(raw), sizes, min_bytes, ANCHOR_BYTES)


def _least_in_windows(hashes: np.ndarray, sizes: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """Anchors of ``short`` symbols in windows of ``length``, for texts of ``sizes`` symbols."""
    place = np.arange(len(hashes), dtype="uint64")
    ranked = (hashes >> _POSITION_BITS << _POSITION_BITS) | place  # equal ones: the first in the window
    least = _sliding_least(ranked, length - short + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begin = sizes.cumsum() - sizes
    window = np.arange(len(least))
    window = window[text[window] == text[window + length - 1]]
    at = (least[window] & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype("int64")
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, "int64")
    last = np.concatenate([first[1:] - 1, [len(at) - 1]]) if len(at) else first
    owner = text[window[first]]
    return (owner, hashes[at[first]].view("int64"), at[first] - begin[owner],
            window[first] - begin[owner], window[last] - begin[owner])


def find_words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Words of all texts: text number, hash, first byte and end byte.

    Words stand between spaces. Their punctuation plays no part in the hash,
    and what has no letter or digit is no word.
    """
    raw = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "uint32")
    kind = np.minimum(raw, len(_SPACE) - 1)
    space, spells = _SPACE[kind], _SPELLS[kind]
    start = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(start):
        return tuple(np.zeros(0, t) for t in ("int64", "uint64", "int64", "int64"))
    end = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    before = spells.cumsum() - spells
    within = before[start[0]:] - np.repeat(before[start], np.diff(start, append=len(raw)))
    power = np.full(within.max() + 1, _MIX).cumprod()
    letter = (raw[start[0]:] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    letter = (letter ^ (letter >> np.uint64(32))) * power[within] * spells[start[0]:]
    value = np.add.reduceat(letter, start - start[0])
    value = (value ^ (value >> np.uint64(32))) * _MIX
    sizes = np.array([len(t) + 1 for t in texts])
    begin = sizes.cumsum() - sizes
    text = np.searchsorted(begin, start, "right") - 1
    width = 1 + (raw >= 0x80).astype("int64") + (raw >= 0x800) + (raw >= 0x10000)
    byte = width.cumsum() - width
    real = np.add.reduceat(spells.astype("int64"), start) > 0
    return text[real], value[real], (byte[start] - byte[begin[text]])[real], (byte[end] - byte[begin[text]])[real]


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each one on."""
    found = np.zeros(max(0, len(words) - length + 1), "uint64")
    for i in range(length):
        found = (found ^ (found >> np.uint64(29))) * _MIX + words[i:i + len(found)]
    return found ^ (found >> np.uint64(32))


@dataclass(frozen=True)
class Bytes:
    """Passages of ``length`` bytes, with their UTF-8 bytes as symbols."""

    length: int = MIN_BYTES
    short: int = ANCHOR_BYTES
    symbol: str = "uint8"

    @property
    def least_bytes(self) -> int:
        return self.length

    def anchors(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        return find_anchors([t.encode() for t in texts], self.length)

    def symbols(self, texts: list[str]) -> list[bytes]:
        return [t.encode() for t in texts]

    def spans(self, texts: list[str], spans: list) -> list[list[tuple[int, int]]]:
        """Byte spans of spans of symbols; a span that no text reaches stands for the whole text."""
        return [[(a, min(b, len(t.encode()))) for a, b in own] for t, own in zip(texts, spans)]


@dataclass(frozen=True)
class Words:
    """Passages of ``length`` words, with the hashes of the words as symbols."""

    length: int
    symbol: str = "uint64"

    @property
    def short(self) -> int:
        return min(ANCHOR_WORDS, self.length)

    @property
    def least_bytes(self) -> int:
        return 2 * self.length - 1

    def anchors(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        text, words, _, _ = find_words(texts)
        if len(words) < self.length:
            return tuple(np.zeros(0, "int64") for _ in range(5))
        return _least_in_windows(_run_hashes(words, self.short), np.bincount(text, minlength=len(texts)), self.length, self.short)

    def symbols(self, texts: list[str]) -> list[bytes]:
        text, words, _, _ = find_words(texts)
        ends = np.searchsorted(text, np.arange(len(texts)), "right")
        return [words[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def spans(self, texts: list[str], spans: list) -> list[list[tuple[int, int]]]:
        text, _, start, end = find_words(texts)
        ends = np.searchsorted(text, np.arange(len(texts)), "right").tolist()
        return [[(int(start[at + a]), int(end[min(at + b, stop) - 1])) for a, b in own if stop - at >= self.length]
                for at, stop, own in zip([0, *ends], ends, spans)]


def repeated_windows(contexts: list[bytes], anchored: np.ndarray, length: int, short: int = ANCHOR_BYTES,
                     symbol: str = "uint8") -> np.ndarray:
    """Which windows of ``length`` symbols of which contexts occur in another context too.

    ``anchored`` is the place of the anchor, ``short`` symbols, in each context. The result has a
    row for each context and a column for each window start, the last column
    being a window that starts with its anchor.
    """
    n, before = len(contexts), length - short
    width = before + length
    flat = np.frombuffer(b"".join(contexts), symbol)
    sizes = np.array([len(c) for c in contexts], "int64") // flat.itemsize
    if flat.itemsize > 1:
        flat = np.unique(flat, return_inverse=True)[1]
    absent = int(flat.max(initial=0)) + 1
    symbols = np.full((width, n), absent, "uint16" if absent < 1 << 16 else "uint32")
    column = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes) + np.repeat(before - anchored, sizes)
    symbols[column, np.repeat(np.arange(n), sizes)] = flat
    found = np.zeros((n, before + 1), bool)
    order = np.arange(n)
    common = np.zeros(n + 1, "int32")  # of each suffix in order with the one before it
    for c in range(width - 1, -1, -1):
        own = symbols[c, order]
        moved = np.argsort(own, kind="stable")
        # between two suffixes that the same symbol now precedes: the least of all between them
        bounds = np.empty(2 * n - 2, "int64")
        bounds[0::2], bounds[1::2] = moved[:-1] + 1, moved[1:] + 1
        own = own[moved]
        same = (own[1:] == own[:-1]) & (own[1:] != absent)
        pairs = bounds.reshape(-1, 2)[same].ravel()
        common = np.zeros(n + 1, "int32") if not len(pairs) else _joined(common, pairs, same, n)
        order = order[moved]
        if c <= before:
            long = common >= length
            found[order, c] = long[:-1] | long[1:]
    return found


def _joined(common: np.ndarray, pairs: np.ndarray, same: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n + 1, "int32")
    out[1:n][same] = np.minimum.reduceat(common, pairs)[::2] + 1
    return out


def _bundles(batches) -> Iterator[pa.Table]:
    """Rows in order of their anchor, cut only between anchors."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        anchor = batch.column(0).to_numpy()
        start = 0
        for cut in (np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist():
            if rows + cut - start >= BUNDLE:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, rows, start = [], 0, cut
        held.append(batch.slice(start))
        rows += batch.num_rows - start
    if rows:
        yield pa.Table.from_batches(held)


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds two hashes that identify a text, so that copies share all further work."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"),
                       F.xxhash64(text).alias("key"), F.hash(text).alias("check"))


def find_repeats(docs: DataFrame, text_col: str = "text", unit: Bytes | Words = Bytes()) -> DataFrame:
    """Spans of symbols to remove from each distinct text: ``key``, ``check``, ``spans``."""
    texts = _keyed(docs, text_col).select("text", "key", "check")

    def anchors(batches):
        for part in text_slices(batches, 0, 1 << 19):
            owner, *rest = unit.anchors(part.column(0).to_pylist())
            own = [part.column(i).take(pa.array(owner)) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*own, *[pa.array(c) for c in rest]],
                                             names=["key", "check", "anchor", "at", "first", "last"])

    spots = texts.where(F.octet_length("text") >= unit.least_bytes).mapInArrow(
        anchors, "key long, check int, anchor long, at long, first long, last long").distinct()
    spots = write_table(spots, fresh_dir(docs.sparkSession, "passage-anchors"))
    shared = spots.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = (spots.join(shared, "anchor", "left_semi").groupBy("key", "check")
              .agg(F.collect_list(F.struct("anchor", "at", "first", "last")).alias("spots")))

    size = np.dtype(unit.symbol).itemsize

    def cut(batches):
        for part in text_slices(batches, 0, 1 << 20):
            places = collections.defaultdict(list)
            text, *rest = [part.column(i).to_pylist() for i in range(4)]
            for body, key, check, spots in zip(unit.symbols(text), *rest):
                for s in spots:
                    context = body[size * s["first"]:size * (s["last"] + unit.length)]
                    places[s["anchor"], s["at"] - s["first"], context].append((key, check, s["at"]))
            columns = [*zip(*places), list(places.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, context_schema.types)],
                                             schema=context_schema)

    place_type = pa.struct([("key", pa.int64()), ("check", pa.int32()), ("at", pa.int64())])
    context_schema = pa.schema([("anchor", pa.int64()), ("before", pa.int64()), ("context", pa.binary()),
                                ("places", pa.list_(place_type))])
    contexts = (texts.join(wanted, ["key", "check"]).select("text", "key", "check", "spots").mapInArrow(
        cut, "anchor long, before long, context binary, places array<struct<key:long,check:int,at:long>>"))

    def compare(batches):
        for bundle in _bundles(batches):
            places = collections.defaultdict(list)
            for before, context, own in zip(*[bundle[n].to_pylist() for n in ("before", "context", "places")]):
                places[before, context] += own
            before, distinct = zip(*places)
            found = repeated_windows(list(distinct), np.array(before), unit.length, unit.short, unit.symbol)
            for row, (context, own) in enumerate(zip(distinct, places.values())):
                if len(own) > 1:
                    start = unit.length - unit.short - before[row]
                    found[row, start:start + len(context) // size - unit.length + 1] = True
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype("int8"), axis=1)
            row, start = np.nonzero(edge == 1)
            stop = np.nonzero(edge == -1)[1]
            own = list(places.values())
            sizes = np.array([len(own[r]) for r in row.tolist()], "int64")
            of = pa.array(list(itertools.chain.from_iterable(own[r] for r in row.tolist())), place_type)
            shift = of.field("at").to_numpy() - (unit.length - unit.short)
            yield pa.RecordBatch.from_arrays(
                [of.field("key"), of.field("check"), pa.array(np.repeat(start, sizes) + shift),
                 pa.array(np.repeat(stop - 1 + unit.length, sizes) + shift)], names=["key", "check", "start", "end"])

    repeats = (contexts.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(compare, "key long, check int, start long, end long"))
    copies = (texts.where(F.octet_length("text") >= unit.least_bytes).groupBy("key", "check")
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).cast("long").alias("end"))
              .where("n > 1").select("key", "check", F.lit(0).cast("long").alias("start"), "end"))
    return repeats.unionByName(copies).groupBy("key", "check").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES,
                   min_words: int | None = None) -> DataFrame:
    """``docs`` with ``kept_bytes``, the UTF-8 text without repeats, ``kept_text`` and ``removed``.

    ``kept_text`` is the same as text, without characters of which only a part
    stayed. ``removed`` lists the maximal byte spans that went. A NULL text counts as
    empty; a text below ``min_bytes`` bytes stays whole. Of repeated rows or
    equal texts nothing stays if they are long enough. With ``min_words``,
    passages are measured in words instead: runs of so many words that occur
    more than once go, however short the words are.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    def apply(batches):
        for part in small_slices(batches, 256):
            kept, removed = [], []
            texts = [t or "" for t in part.column(0).field(at).to_pylist()]
            spans = [[(s["start"], s["end"]) for s in own or []] for own in part.column(1).to_pylist()]
            touched = [i for i, own in enumerate(spans) if own]
            for i, own in zip(touched, unit.spans([texts[i] for i in touched], [spans[i] for i in touched])):
                spans[i] = own
            for text, own in zip(texts, spans):
                body, runs = text.encode(), []
                for start, end in own:
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": start, "end": end})
                ends = [0, *[r["end"] for r in runs]]
                kept.append(b"".join(body[a:b] for a, b in zip(ends, [*[r["start"] for r in runs], len(body)])))
                removed.append(runs)
            text = [k.decode(errors="ignore") for k in kept]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(kept, pa.binary()), pa.array(text, pa.string()), pa.array(removed, spans_type)],
                names=["doc", "kept_bytes", "kept_text", "removed"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    rest = docs.drop("kept_bytes", "kept_text", "removed")
    unit = Words(min_words) if min_words else Bytes(min_bytes)
    repeats = find_repeats(docs, text_col, unit)
    joined = _keyed(rest, text_col).join(repeats, ["key", "check"], "left")
    schema = T.StructType([T.StructField("doc", rest.select(F.struct("*")).schema[0].dataType),
                           *T.StructType.fromDDL("kept_bytes binary, kept_text string, removed array<struct<start:long,end:long>>")])
    at = column_index(rest, text_col)
    return joined.select("doc", "spans").mapInArrow(apply, schema).select("doc.*", "kept_bytes", "kept_text", "removed")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.col("kept_text").alias("text"))
