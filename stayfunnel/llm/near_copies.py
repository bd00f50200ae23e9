"""Classes of documents that are copies or near copies of each other.

Order MinHash: a text is a sequence of five-word shingles, each labelled with
how often it has occurred before, so that no two are equal. Each of several
hash functions picks the few least shingles and keeps them in the order of the
text; texts in which such a sample agrees are compared. Because the samples
keep the order, agreement follows edit similarity rather than mere overlap.

Compared texts are aligned within a band around the diagonal: of the shingles
they share, the longest chain in the order of both texts counts, relative to
all shingles of the two. Links of 0.8 or more join texts into classes.
Before that, short parity sketches rule out pairs that differ in too many
shingles; they never rule out a link.

Equal texts are one node throughout. Each sample's texts are compared with a
leader, not with one another; different samples choose different leaders. Where
the texts of a sample are still in several classes after that, they are split by
ever more shingles, and the texts of each part choose two leaders of their own.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table, text_slices
from stayfunnel.session import fresh_dir, work_dir
from stayfunnel.tables import write_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SAMPLES = 20
#: Shingles of a sample.
SAMPLE_SHINGLES = 3
#: Orders in which the samples choose their leaders.
LEADER_ORDERS = 4
#: Numbers of further shingles by which a sample's texts are split to choose new leaders.
SPLITS = (0, 1, 2, 3, 4, 6, 8, 11, 15, 20, 27, 36, 57)
#: 64-bit words of a text's parity sketch.
SKETCH_WORDS = 16
#: Links between texts that are stored together while classes are put together.
LINKS_PER_PARTITION = 200_000

_NONE = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(24)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-labelled shingles of all texts, and each text's number of them.

    A text of fewer than five words is one shingle.
    """
    words = [t.split() or [""] for t in texts]
    flat = pa.array([w for own in words for w in own + [None] * (SHINGLE_WORDS - len(own))]).dictionary_encode()
    value = np.array([xxhash.xxh64_intdigest(w) for w in flat.dictionary.to_pylist()] + [1], "uint64")
    value = value[flat.indices.fill_null(len(value) - 1).to_numpy()]
    sizes = np.array([max(len(own), SHINGLE_WORDS) for own in words])
    hashes = np.zeros(len(value) - SHINGLE_WORDS + 1, "uint64")
    for i in range(SHINGLE_WORDS):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX + value[i:i + len(hashes)]
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[:len(hashes)] == text[SHINGLE_WORDS - 1:]
    hashes, text = hashes[inside], text[:len(hashes)][inside]
    # number equal shingles of a text in their order
    own = hashes ^ (text.astype("uint64") * _MIX)
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    at = np.arange(len(order))
    label = np.empty(len(order), "uint64")
    label[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return (hashes + label * np.uint64(0xD6E8FEB86659FD93)) * _MIX, sizes - SHINGLE_WORDS + 1


def order_samples(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for each text (row) and sample: its least shingles in text order.

    The second array has a byte for each of these shingles, by which texts of
    the same sample can be told apart.
    """
    starts = sizes.cumsum() - sizes
    place = np.arange(len(hashes), dtype="uint64")
    out = np.empty((len(sizes), SAMPLES), "uint64")
    marks = np.empty((len(sizes), SAMPLES, SAMPLE_SHINGLES), "uint8")
    mixed = hashes ^ (hashes >> np.uint64(32))
    for s in range(SAMPLES):
        factor = np.uint64(xxhash.xxh64_intdigest(b"%d" % s) | 1)
        ranked = (mixed * factor) >> _PLACE_BITS << _PLACE_BITS | place
        picked = np.empty((len(sizes), SAMPLE_SHINGLES), "uint64")
        for i in range(SAMPLE_SHINGLES):
            least = np.minimum.reduceat(ranked, starts)
            at = least & np.uint64((1 << int(_PLACE_BITS)) - 1)
            picked[:, i] = np.where(least == _NONE, _NONE, at)
            ranked[at[least != _NONE].astype("int64")] = _NONE
        known = hashes[np.minimum(picked, len(hashes) - 1).astype("int64")]
        marks[:, s] = np.where(picked == _NONE, np.uint64(0), known * _MIX >> np.uint64(56))
        picked.sort(axis=1)
        code = np.full(len(sizes), s + 1, "uint64")
        for i in range(SAMPLE_SHINGLES):
            here = picked[:, i]
            value = np.where(here == _NONE, np.uint64(0), hashes[np.minimum(here, len(hashes) - 1).astype("int64")])
            code = (code ^ (code >> np.uint64(31))) * _MIX + value
        out[:, s] = code
    return out, marks.reshape(len(sizes), -1)


def parity_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text (row) bits that tell whether an odd number of its shingles falls on them.

    A shingle that only one of two texts has changes one bit, so their sketches
    never differ in more bits than the texts do in shingles.
    """
    bit = hashes * _MIX >> np.uint64(32)
    word = np.repeat(np.arange(len(sizes)), sizes) * SKETCH_WORDS + (bit >> np.uint64(6)).astype("int64") % SKETCH_WORDS
    out = np.zeros(len(sizes) * SKETCH_WORDS, "uint64")
    np.bitwise_xor.at(out, word, np.uint64(1) << (bit & np.uint64(63)))
    return out.view("int64").reshape(len(sizes), SKETCH_WORDS)


def aligned_similarity(first: str, second: str, least: float = MIN_SIMILARITY) -> float:
    """Shingles in the longest common chain over all shingles; 0 if surely below ``least``."""
    (a, _), (b, _) = shingles([first]), shingles([second])
    total = len(a) + len(b)
    band = total - 2 * int(least / (1 + least) * total) + 1  # a chain that long never strays further
    _, at, on = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - on) <= band
    at, on = at[near], on[near]
    if len(at) < least * (total - len(at)):
        return 0.0
    on = on[np.argsort(at)]
    if (on[1:] > on[:-1]).all():
        chain = len(on)
    else:
        ends: list[int] = []
        for x in on.tolist():
            i = bisect_left(ends, x)
            ends[i:i + 1] = [x]
        chain = len(ends)
    return chain / (total - chain)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the least node of its component, ``root``, for all nodes of the links ``a``, ``b``.

    Every round hangs each node's neighbours on its least neighbour, once for
    the larger and once for the smaller ones, until only stars are left. Links
    are stored in partitions that suit their number, so that few links make few files.
    """
    work_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").checkpoint()
    ways = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    state = None
    while True:
        summary = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = summary
        partitions = 1 + summary[0] // LINKS_PER_PARTITION
        both = edges.coalesce(partitions).select(F.inline(ways))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).repartition("u").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # a node's link to its least neighbour stays, its other neighbours move there
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = small.coalesce(partitions).checkpoint()


def _possible(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """``pairs`` without those that differ in more shingles than similar texts can."""
    first, second = (sketches.select(F.col("node").alias(n), F.col("size").alias(f"{n}_size"), F.col("sketch").alias(f"{n}_sketch"))
                     for n in "ab")
    differ = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    most = (F.col("a_size") + F.col("b_size")) * ((1 - least) / (1 + least)) + 1e-6
    return pairs.join(first, "a").join(second, "b").where(differ <= most).select("a", "b")


def _linked(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those of the ``pairs`` of nodes whose texts are similar, with their ``similarity``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    one_each = texts.join(wanted.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.max("text").alias("text"))

    def align(batches):
        for part in text_slices(batches, 2, 1 << 20):
            values = [aligned_similarity(x, y, least) for x, y in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(values, pa.float64())],
                                             names=["a", "b", "similarity"])

    # the two texts of a pair differ, so they are its least and its greatest
    return (one_each.join(wanted, "node").groupBy("a", "b").agg(F.min("text").alias("x"), F.max("text").alias("y"))
            .mapInArrow(align, "a long, b long, similarity double").where(F.col("similarity") >= least))


def near_copy_links(docs: DataFrame, text_col: str = "text", least: float = MIN_SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` with their ``similarity`` between the hashes of different texts: enough to join each class."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("node"))

    def sample(batches):
        for part in text_slices(batches, 0, 2 << 20):
            hashes, sizes = shingles(part.column(0).to_pylist())
            codes, marks = order_samples(hashes, sizes)
            own, sketches = [None] * codes.size, [None] * codes.size
            own[::SAMPLES] = [m.tobytes() for m in marks]  # once for each text
            sketches[::SAMPLES] = list(parity_sketches(hashes, sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.ravel().view("int64")), pa.array(np.tile(np.arange(SAMPLES, dtype="int32"), len(sizes))),
                 pa.array(np.repeat(part.column(1).to_numpy(), SAMPLES)), pa.array(np.repeat(sizes, SAMPLES)), pa.array(own, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))],
                names=["code", "sample", "node", "size", "marks", "sketch"])

    samples = texts.mapInArrow(sample, "code long, sample int, node long, size long, marks binary, sketch array<long>").distinct()
    samples = write_table(samples, fresh_dir(docs.sparkSession, "text-samples"))  # columns take less room than a checkpoint
    once = samples.where("sample = 0").select("node", "size", "marks", "sketch")
    similar_size = F.least("size", "leader.size") >= least * F.greatest("size", "leader.size")
    pair = {"a": F.least("node", "leader.node"), "b": F.greatest("node", "leader.node")}

    order = F.xxhash64(F.col("sample") % LEADER_ORDERS, "node")
    leaders = (samples.groupBy("code").agg(F.min_by(F.struct("node", "size"), order).alias("leader"), F.count("node").alias("n"))
               .where("n > 1").select("code", "leader").checkpoint())
    members = samples.drop("marks", "sketch").join(leaders, "code").where("node != leader.node").withColumns(pair)
    pairs = members.where(similar_size).select("a", "b").distinct().checkpoint()
    links = _linked(texts, _possible(pairs, once, least).checkpoint(), least).checkpoint()

    # texts that are linked so far, directly or over others, have the same tie and need no further comparison
    tied = (members.select("code", "sample", "node", "size").join(connected(links), "node", "left")
            .select("code", "sample", "node", "size", F.coalesce("root", "node").alias("tie")).checkpoint())
    mixed = tied.groupBy("code").agg(F.min("tie").alias("low"), F.max("tie").alias("high")).where("low < high").select("code")
    others = F.expr(f"substring(concat(marks, marks), {SAMPLE_SHINGLES} * (sample + 1) + 1, {SAMPLE_SHINGLES * (SAMPLES - 1)})")
    unresolved = (tied.join(mixed, "code", "left_semi").groupBy("node", "size", "tie")
                  .agg(F.collect_list(F.struct("code", "sample")).alias("own")))  # at most SAMPLES of each text
    parts = (unresolved.join(once.select("node", "marks"), "node").select("node", "size", "tie", "marks", F.inline("own"))
             .withColumn("others", others).withColumn("split", F.explode(F.array(*map(F.lit, SPLITS))))
             .select(F.xxhash64("code", "split", F.expr("substring(others, 1, split)")).alias("part"), "node", "size", "tie",
                     F.xxhash64(F.col("sample") % LEADER_ORDERS, "split", "node").alias("order")))
    # within a part, one text stands for all that are in one class already; each part picks its own
    parts = parts.groupBy("part", "tie").agg(F.min(F.struct("order", "node", "size")).alias("text"))
    whole = F.struct("text", "tie")
    # the two leaders meet once: the first is no candidate of the last
    two = F.array(F.struct(F.col("first").alias("leader"), F.lit(None).cast("long").alias("met")),
                  F.struct(F.col("last").alias("leader"), F.col("first.text.node").alias("met")))
    leaders = (parts.groupBy("part").agg(F.min(whole).alias("first"), F.max(whole).alias("last")).where("first != last")
               .select("part", F.inline(two))
               .select("part", F.struct("leader.text.node", "leader.text.size", "leader.tie").alias("leader"), "met"))
    parts = parts.select("part", "tie", "text.node", "text.size")
    more = (parts.join(leaders, "part").where("not tie <=> leader.tie and not node <=> met").where(similar_size).withColumns(pair)
            .select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"))
    return links.unionByName(_linked(texts, _possible(more, once, least).checkpoint(), least))


def near_copy_classes(docs: DataFrame, text_col: str = "text", least: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with ``near_class``: equal for copies and near copies, different otherwise.

    Equal texts share a class, NULL counting as empty; texts of fewer than five
    words match only if their words are equal. Every row stays. A column of
    that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    root = "root_of_" + max([text_col, *docs.columns], key=len)  # no column of docs
    classes = connected(near_copy_links(docs, text_col, least)).select(F.col("node").alias("near_class"), F.col("root").alias(root))
    rows = docs.drop("near_class").withColumn("near_class", F.xxhash64(text))
    return rows.join(classes, "near_class", "left").select(
        *[F.col(f"`{c}`") for c in rows.columns if c != "near_class"], F.coalesce(root, "near_class").alias("near_class"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near copies: that with the smallest id, NULL ids last."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    classes = near_copy_classes(docs, text_col)
    return classes.groupBy("near_class").agg(F.min_by(whole, first).alias("kept")).select("kept.*")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document, named by its smallest document id, and the class's size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = near_copy_classes(docs).select("doc_id", "near_class")
    named = rows.groupBy("near_class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(named, "near_class").select("doc_id", "class_id", "class_size")
