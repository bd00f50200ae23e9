"""How text filters interact: what each one removes in every order of applying them.

Five filters judge a text: too short (A), too few different words (B), too many
capitals (C), markup characters (D), and being a copy of a document with a
smaller id (E). The first four depend on the text alone. Copies are found with
radix tries: texts are dealt to tasks by prefixes that grow where many texts
share them, and each task holds its texts in a compressed trie whose terminals
keep the smallest id. What is left is one bit mask a document, and all 120
orders follow from the counts of the masks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table, text_slices

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
#: Least share of different words and greatest share of capitals, in percent.
MIN_DISTINCT, MAX_CAPITALS = 50, 2
MARKUP = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that continue a character.
CONTINUATIONS = bytes(range(0x80, 0xC0))

#: A prefix that holds more bytes of text than an equal share of this many per shuffle partition is split by a longer one.
SHARES = 4
#: Prefixes that hold fewer bytes stay whole.
LEAST_BYTES = 1 << 20
FIRST_PREFIX, PREFIX_GROWTH = 8, 8

_MARKS = "doc_id long, part string, failed int, copies long, deal int, text binary"


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    chars = len(text.translate(None, CONTINUATIONS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS * chars) << 2
            | (MARKUP.search(text) is not None) << 3)


class _Node:
    """A trie node: its children by their first byte, and what ends here."""

    __slots__ = ("label", "children", "holder")

    def __init__(self, label: bytes):
        self.label, self.children, self.holder = label, {}, None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # a[:low] is shared, a[:high] is not
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class TextTrie:
    """Compressed trie of texts; the node where a text ends holds its smallest id.

    ``holder`` is the pair of that id and the rows that bear it, counted by
    their marks. Documents without an id come after all others.
    """

    def __init__(self):
        self.root = _Node(b"")

    def _terminal(self, text: bytes) -> _Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                same = _shared(child.label, text[at:at + len(child.label)])
                fork = node.children[text[at]] = _Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                child = fork
            at += len(child.label)
            node = child
        return node

    def insert(self, text: bytes, doc_id: int | None, marks: tuple, copies: int) -> Iterator[tuple]:
        """Add rows of a document; yield (id, marks, copies) of rows that turn out to be copies."""
        node = self._terminal(text)
        rank = (doc_id is None, doc_id)
        if node.holder is None or rank < (node.holder[0] is None, node.holder[0]):
            if node.holder:
                yield from ((node.holder[0], m, n) for m, n in node.holder[1].items())
            node.holder = (doc_id, {marks: copies})
        elif doc_id == node.holder[0]:
            node.holder[1][marks] = node.holder[1].get(marks, 0) + copies
        else:
            yield doc_id, marks, copies

    def originals(self) -> Iterator[tuple]:
        """(text, id, marks, copies) of the rows that hold a terminal."""
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.holder:
                yield from ((text, node.holder[0], m, n) for m, n in node.holder[1].items())
            stack += [(child, text) for child in node.children.values()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["doc_id", "part", "failed", "copies", "deal", "text"])


def _mark(batches: Iterable[pa.RecordBatch], crowded: dict[int, set]) -> Iterator[pa.RecordBatch]:
    """Judge texts; of equal ones in a slice only the smallest id's text travels on."""
    lengths = sorted(crowded)
    for part in text_slices(batches, 2):
        trie, rows = TextTrie(), []
        for doc_id, source, text in zip(*(c.to_pylist() for c in part.columns)):
            found = trie.insert(text, doc_id, (source, failed_filters(text)), 1)
            rows += [(i, s, failed | COPY, n, (i or 0) & 0x7FFFFFFF, None) for i, (s, failed), n in found]
        for text, doc_id, (source, failed), n in trie.originals():
            size = next((k for k in lengths if text[:k] not in crowded[k]), None)
            rows.append((doc_id, source, failed, n, zlib.crc32(text[:size]) & 0x7FFFFFFF, text))
        yield _batch(rows)


def _find_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a task's texts into one trie and tell copies from originals."""
    trie = TextTrie()
    for batch in batches:
        rows = []
        for doc_id, source, failed, copies, deal, text in zip(*(c.to_pylist() for c in batch.columns)):
            if text is None:  # known to be a copy
                rows.append((doc_id, source, failed, copies, deal, None))
                continue
            found = trie.insert(text, doc_id, (source, failed), copies)
            rows += [(i, s, f | COPY, n, deal, None) for i, (s, f), n in found]
        yield _batch(rows)
    yield _batch([(doc_id, source, failed, n, None, None) for _, doc_id, (source, failed), n in trie.originals()])


def crowded_prefixes(texts: DataFrame, limit: int) -> dict[int, set]:
    """Prefixes that over ``limit`` bytes of longer texts share, by their length.

    The lengths grow until no prefix of that length is crowded; the last one
    has an empty set. At most (bytes of all texts / ``limit``) prefixes of a
    length come back, and only texts that begin with one are read further.
    ``texts`` has one binary column ``text``.
    """
    found, length = {}, FIRST_PREFIX
    while True:
        heads = texts.where(F.octet_length("text") > length).groupBy(F.substring("text", 1, length).alias("head"))
        rows = heads.agg(F.sum(F.octet_length("text")).alias("bytes")).where(F.col("bytes") > limit).collect()
        found[length] = {bytes(r.head) for r in rows}
        if not rows:
            return found
        known = texts.sparkSession.createDataFrame([(r.head,) for r in rows], "head binary")
        texts = texts.join(F.broadcast(known), F.substring("text", 1, length) == known["head"], "left_semi")
        length *= PREFIX_GROWTH


def filter_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                 least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (bits of the filters that the text fails, A lowest) and ``copies``.

    Rows that agree in all of these are counted in ``copies``. A NULL text or
    part counts as empty. A row is a copy if a smaller id has the same text;
    NULL ids come after all others, and rows of one id aren't copies of each other.
    """
    table = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    shares = SHARES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # so there are at most as many crowded prefixes of a length as there are shares
    crowded = crowded_prefixes(table.select("text"), max(least_bytes, total // shares))
    marked = table.mapInArrow(lambda batches: _mark(batches, crowded), _MARKS)
    return marked.repartition("deal").mapInArrow(_find_copies, _MARKS).select("doc_id", "part", "failed", "copies")


def _steps() -> Column:
    """Every order of the filters and every step in it, with the bits of the filters before and at that step."""
    rows = [(order, step + 1, sum(1 << FILTERS.index(x) for x in order[:step]), 1 << FILTERS.index(order[step]))
            for order in map("".join, permutations(FILTERS)) for step in range(len(FILTERS))]
    return F.from_json(F.lit("[" + ",".join('{"filter_order":"%s","step":%d,"before":%d,"own":%d}' % r for r in rows) + "]"),
                       "array<struct<filter_order:string,step:int,before:int,own:int>>")


def audit_filters(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part.

    ``masks`` comes from :func:`filter_masks`; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Documents without a label count as neither good
    nor toxic; of several labels of an id the greatest counts. No documents
    give no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    count = lambda label: F.sum(F.when(F.col(label) == 1, F.col("copies")).otherwise(0))
    per_mask = (masks.join(known, "doc_id", "left").groupBy("part", "failed")
                .agg(F.sum("copies").alias("docs"), count("quality").alias("good"), count("toxic").alias("toxic")))
    per_part = per_mask.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("masks"))

    before, own = F.col("s.before"), F.col("s.own")

    def total(where, what=lambda m: m.docs):
        return F.aggregate("masks", F.lit(0).cast("long"), lambda sum_, m: sum_ + F.when(where(m.failed), what(m)).otherwise(0))

    fails = lambda m: m.bitwiseAND(own) != 0
    reached = lambda m: m.bitwiseAND(before) == 0
    removed = lambda m: fails(m) & reached(m)
    orders = F.lit(len(list(permutations(FILTERS))))
    return per_part.select("part", "masks", F.explode(_steps()).alias("s")).select(
        "part", "s.filter_order", "s.step",
        total(lambda m: reached(m) & ~fails(m)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: fails(m) & ~reached(m)).alias("redundant"),
        total(lambda m: m == own).alias("unique_fails"),
        total(removed, lambda m: m.good).alias("good_lost"),
        total(removed, lambda m: m.toxic).alias("toxic_lost"),
        # of the filters that a text fails, each comes first in an equal share of the orders
        total(fails, lambda m: m.docs * (orders / F.bit_count(m.failed)).cast("long")).alias("shapley"))


def filter_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and order of the five filters, what every step removes."""
    masks = filter_masks(read_table(spark, folder, "documents"))
    return audit_filters(masks, read_table(spark, folder, "labels"))
