"""Language-model scores from a probabilistic suffix tree.

The model reads a text as symbols: the bytes of its lower-cased words, a space
between words and an end mark. It holds the next-symbol distribution of many
contexts of different lengths. A context belongs to the tree only if it is
frequent enough and its distribution diverges from that of the next shorter
one; each distribution is smoothed with the shorter context's. A symbol's
probability is that of the longest context in the tree that ends before it.

Word counts of all training texts give a unigram score for comparison.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import column_index, read_table, text_slices
from stayfunnel.session import work_dir

#: Symbols of the longest context.
DEPTH = 5
#: Symbols that a context must precede at least. A larger corpus shows more
#: contexts that often, so the tree grows with it.
MIN_COUNT = 50
#: Least gain, in nats over the training symbols, of a context over the shorter one.
MIN_GAIN = 20.0
#: Weight, in symbols, of the shorter context's distribution in the longer one's.
SMOOTHING = 8.0
#: Words with at least this share of all tokens are looked up inside tasks (at
#: most 1 / COMMON_SHARE of them); the counts of all others come by a join.
COMMON_SHARE = 1e-6
#: Distinct symbol groups or words that a counting task gathers before it passes them on.
GATHERED = 2_000_000

GAP, END = b" ", b"\n"
_BYTE = np.uint64(8)


def tokens(text: str | None) -> list[bytes]:
    """The lower-cased words of a text."""
    return (text or "").encode().lower().split()  # of bytes, only ASCII letters and spaces count


def symbols(texts: list[list[bytes]]) -> np.ndarray:
    """Contexts with their next symbol for all texts, given as lists of words.

    A row packs the DEPTH symbols before a symbol into the high bytes of a
    number, the latest highest, and the symbol itself into the lowest byte.
    """
    start = END * DEPTH
    body = [b"".join((start, *[w + GAP for w in words], END)) for words in texts]
    raw = np.frombuffer(b"".join(body), "uint8").astype("uint64")
    sizes = np.array([len(b) for b in body], "int64")
    packed = raw[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        packed |= raw[DEPTH - back:len(raw) - back] << np.uint64(64 - 8 * back)
    inside = np.ones(len(raw), bool)
    begins = np.concatenate([[0], sizes.cumsum()[:-1]])
    for i in range(DEPTH):
        inside[begins + i] = False
    return packed[inside[DEPTH:]]


def shorten(packed: np.ndarray, length: int) -> np.ndarray:
    """The rows with only the latest ``length`` symbols of their contexts."""
    high = ((1 << 8 * length) - 1) << (64 - 8 * length) if length else 0
    return packed & np.uint64(high | 0xFF)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class SuffixTree:
    """Contexts of up to DEPTH symbols with smoothed next-symbol probabilities."""

    def __init__(self):
        self.levels: list[tuple] = []

    def log_probability(self, packed: np.ndarray) -> np.ndarray:
        """Natural logarithm of each row's symbol probability after its context.

        Sorted rows are found several times faster than others.
        """
        out = np.full(len(packed), -np.log(256.0))
        for length, (contexts, rest, rows, values) in enumerate(self.levels):
            if not len(contexts):
                continue
            short = shorten(packed, length)
            at, known = _find(contexts, short >> _BYTE)
            out[known] += rest[at[known]]
            place, seen = _find(rows, short)
            seen &= known
            out[seen] = values[place[seen]]
        return out

    def grow(self, rows: np.ndarray, counts: np.ndarray, min_gain: float = MIN_GAIN,
             smoothing: float = SMOOTHING) -> None:
        """Add the contexts that are one symbol longer than the longest so far."""
        order = np.argsort(rows)
        rows, counts = rows[order], counts[order].astype("float64")
        contexts, group = np.unique(rows >> _BYTE, return_inverse=True)
        totals = np.bincount(group, counts, len(contexts))
        shorter = self.log_probability(rows)
        gain = np.bincount(group, counts * (np.log(counts / totals[group]) - shorter), len(contexts))
        kept = gain >= min_gain if self.levels else np.ones(len(contexts), bool)
        values = np.log((counts + smoothing * np.exp(shorter)) / (totals[group] + smoothing))
        self.levels.append((contexts[kept], np.log(smoothing / (totals[kept] + smoothing)),
                            rows[kept[group]], values[kept[group]]))


def _count_symbols(batches):
    """Counts of each context and next symbol in a task's texts."""
    keys, counts = np.zeros(0, "uint64"), np.zeros(0, "int64")
    flush = lambda k, n: pa.RecordBatch.from_arrays([pa.array(k.view("int64")), pa.array(n)], names=["packed", "n"])
    for part in text_slices(batches, 0):
        found = pc.value_counts(pa.array(symbols([tokens(t) for t in part.column(0).to_pylist()])))
        keys = np.concatenate([keys, found.field(0).to_numpy()])
        counts = np.concatenate([counts, found.field(1).to_numpy()])
        if len(keys) > GATHERED:
            keys, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at, counts).astype("int64")
            if len(keys) > GATHERED // 2:
                yield flush(keys, counts)
                keys, counts = keys[:0], counts[:0]
    keys, at = np.unique(keys, return_inverse=True)
    yield flush(keys, np.bincount(at, counts, len(keys)).astype("int64"))


def fit_suffix_tree(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> SuffixTree:
    """The suffix tree of all texts of ``docs``.

    Spark counts the symbols after every context of full length and sums them
    for the shorter ones; only contexts seen at least ``min_count`` times
    come to the driver for the divergence tests.
    """
    full = (docs.select(text_col).mapInArrow(_count_symbols, "packed long, n long")
            .groupBy("packed").agg(F.sum("n").alias("n")))
    lengths = F.explode(F.array(*[F.struct(F.lit(i).alias("length"), F.col("packed").bitwiseAND(
        F.lit(int(shorten(np.full(1, 2**64 - 1, "uint64"), i).view("int64")[0]))).alias("row"))
        for i in range(DEPTH + 1)])).alias("s")
    sums = full.select("n", lengths).groupBy("s.length", "s.row").agg(F.sum("n").alias("n"))
    contexts = sums.groupBy("length", F.shiftrightunsigned("row", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("row", "n")).alias("next"))  # 256 symbols at most
    frequent = (contexts.where((F.col("length") == 0) | (F.col("total") >= min_count))
                .select("length", F.inline("next")).toArrow())
    tree = SuffixTree()
    length = frequent["length"].to_numpy()
    rows, counts = frequent["row"].to_numpy().view("uint64"), frequent["n"].to_numpy()
    for i in range(DEPTH + 1):
        tree.grow(rows[length == i], counts[length == i])
    return tree


def _count_words(batches):
    """Counts of words in a task's texts; the end of each text is the empty word."""
    counts: Counter = Counter()
    flush = lambda: pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
    for part in text_slices(batches, 0):
        counts.update(chain.from_iterable(tokens(t) for t in part.column(0).to_pylist()))
        counts[b""] += part.num_rows
        if len(counts) > GATHERED:
            yield flush()
            counts.clear()
    yield flush()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (as bytes) and how often it occurs, ``n``, in all texts of ``docs``."""
    return (docs.select(text_col).mapInArrow(_count_words, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _token_scores(tree: SuffixTree, texts: list[list[bytes]]) -> np.ndarray:
    """log10 probability of each text under the tree."""
    rows = symbols(texts)
    found = pa.array(rows).dictionary_encode()
    distinct = found.dictionary.to_numpy()
    order = np.argsort(distinct)
    value = np.empty(len(distinct))
    value[order] = tree.log_probability(distinct[order])
    ends = np.flatnonzero((rows & np.uint64(0xFF)) == END[0])
    starts = np.concatenate([[0], ends[:-1] + 1])
    return np.add.reduceat(value[found.indices.to_numpy()], starts) / np.log(10)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every text of ``docs`` by a model of the texts of ``training``.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (word
    counts with 0.1 added to each) and ``score``, the suffix tree's log10
    probability of the text. Other columns of ``docs`` play no part, so their
    names can't clash. A NULL text counts as empty, which is a text of its end
    alone; ids may be NULL or repeated, and every row gets its own result.
    Without training texts all symbols are equally likely.
    """
    spark = docs.sparkSession
    work_dir(spark)
    tree = spark.sparkContext.broadcast(fit_suffix_tree(training, text_col))
    counts = count_words(training, text_col).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = counts.where(F.col("n") >= COMMON_SHARE * total).toArrow()
    common = spark.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())))
    scale = total + 0.1 * (distinct + 1)
    names = ["row", "id", "n_tokens", "n_known", "base_score", "score", "word"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))

    def score(batches):
        known = common.value.get
        for part in text_slices(batches, 2):
            texts = [tokens(t) for t in part.column(2).to_pylist()]
            words = list(chain.from_iterable((*t, b"") for t in texts))
            sizes = np.array([len(t) + 1 for t in texts])
            seen = np.fromiter(map(known, words, repeat(0)), "int64", len(words))
            base = np.where(seen > 0, np.log10((seen + 0.1) / scale), 0.0)
            starts = sizes.cumsum() - sizes
            row = part.column(0).to_numpy()
            # a space is in no word, so these rows meet no count and spread over all partitions
            own = [b" %d" % r for r in row.tolist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes), pa.array(np.add.reduceat((seen > 0).astype("int64"), starts)),
                 pa.array(np.add.reduceat(base, starts)), pa.array(_token_scores(tree.value, texts)),
                 pa.array(own, pa.binary())], names=names)
            rare = np.flatnonzero(seen == 0)
            nothing = lambda kind, n=len(rare): pa.nulls(n, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(row, sizes)[rare]), nothing(part.column(1).type), nothing(pa.int64()), nothing(pa.int64()),
                 nothing(pa.float64()), nothing(pa.float64()), pa.array([words[i] for i in rare.tolist()], pa.binary())],
                names=names)

    kind = docs.schema[column_index(docs, id_col)].dataType.simpleString()
    scored = rows.mapInArrow(
        score, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, word binary")
    counted = scored.join(counts, "word", "left").withColumn("rare", F.col("n_tokens").isNull())
    n = F.coalesce("n", F.lit(0))
    return counted.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(F.col("rare"), (n > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.when(F.col("rare"), F.log10((n + 0.1) / F.lit(float(scale)))).otherwise(F.col("base_score"))).alias("base_score"),
        F.max("score").alias("score")).drop("row")


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of every document, learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
