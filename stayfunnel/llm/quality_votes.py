"""Text quality by the vote of the nearest labelled documents.

Texts become vectors of hashed character triples and of signs of repetition,
weighted by how few documents hold them, and a singular value decomposition of a labelled sample
turns these into short latent-semantic vectors. The sample's vectors are sent
to every task, which compares each document with all of them by exact cosine
products, in blocks, and lets the nearest ones vote with their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import add_text_columns, read_table, text_slices
from stayfunnel.llm.line_rules import repeated_words

#: Buckets that character triples are hashed to.
TRIPLES = 4096
#: Further terms: words in repeated passages and words that equal the one before.
SIGNS = 2
TERMS = TRIPLES + SIGNS
#: Occurrences that a sign counts for if it holds for the whole text.
SIGN_COUNT = 3000
#: Length of the latent-semantic vectors.
TOPICS = 48
#: Labelled documents that vote, at most: those with the smallest hash of their id.
REFERENCES = 4096
NEIGHBOURS = 9
#: Power of the similarity that weighs a neighbour's vote.
SHARPNESS = 4
PASS_SCORE = 0.7
#: Rows of a block; its vectors take 4 * TERMS bytes each.
BLOCK = 512


def _signs(text: str) -> tuple[float, float]:
    words = text.split()
    n = max(1, len(words)) / SIGN_COUNT
    return repeated_words(words) / n, sum(map(str.__eq__, words, words[1:])) / n


def term_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed triple of bytes and each sign occurs in each text."""
    body = [b"  " + t.encode() + b"\n" for t in texts]
    sizes = np.array([len(b) for b in body])
    raw = np.frombuffer(b"".join(body) + b"\n\n", "uint8").astype("uint32")
    triple = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    term = ((triple * np.uint32(2654435761)) >> np.uint32(20)) % np.uint32(TRIPLES)
    row = np.repeat(np.arange(len(texts), dtype="int64"), sizes)
    triples = np.bincount(row * TRIPLES + term, minlength=len(texts) * TRIPLES).reshape(-1, TRIPLES)
    return np.hstack([triples, np.array([_signs(t) for t in texts]).reshape(-1, SIGNS)]).astype("float32")


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


class QualityVotes:
    """Labelled latent-semantic vectors and the projection that makes them."""

    def __init__(self, weighted: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.weights, self.labels = weights, labels.astype("float32")
        # subspace iteration: the leading right singular vectors of the sample
        basis = np.random.default_rng(7).standard_normal((TERMS, TOPICS)).astype("float32")
        for _ in range(6):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        self.basis = basis
        self.vectors = _unit(weighted @ basis)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 in the weighted vote on each text; one half if nobody votes."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = [np.zeros(0)]
        for i in range(0, len(texts), BLOCK):
            near = _unit(weigh(term_counts(texts[i:i + BLOCK]), self.weights) @ self.basis) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(near, top, 1), 1e-3) ** SHARPNESS
            out.append((vote * self.labels[top]).sum(1) / vote.sum(1))
        return np.concatenate(out).astype("float64").clip(0, 1)


def _document_frequencies(batches):
    """In how many of a task's texts each term occurs; the last row counts the texts."""
    found = np.zeros(TERMS + 1, "int64")
    for part in text_slices(batches, 0):
        texts = [t or "" for t in part.column(0).to_pylist()]
        for i in range(0, len(texts), BLOCK):
            found[:TERMS] += (term_counts(texts[i:i + BLOCK]) > 0).sum(0)
        found[TERMS] += len(texts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(found)], names=["term", "n"])


def fit_quality_votes(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", references: int = REFERENCES) -> QualityVotes:
    """Learn from ``labels`` (``id_col`` and a label of 0 or 1) of documents in ``docs``.

    Term weights come from all texts. At most ``references`` labelled documents
    vote; they are picked by a hash of their id. NULL labels and ids are left
    out; several labels of one id count as their mean, several texts as one.
    """
    frequencies = (docs.select(text_col).mapInArrow(_document_frequencies, "term long, n long")
                   .groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").toPandas()["n"].to_numpy())
    found = np.zeros(TERMS + 1) if not len(frequencies) else frequencies
    weights = (np.log((found[TERMS] + 1) / (found[:TERMS] + 1)) + 0.1).astype("float32")

    ids = docs.select(F.col(id_col).alias("id"))
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .groupBy("id").agg(F.avg("label").alias("label")).join(ids, "id", "left_semi")
              .orderBy(F.xxhash64("id"), "id").limit(references))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(picked), "id").groupBy("id").agg(F.max("text").alias("text"), F.max("label").alias("label")))

    def vectors(words):
        rows = [weigh(term_counts(words[i:i + BLOCK]), weights) for i in range(0, len(words), BLOCK)]
        return [[r.tobytes() for block in rows for r in block.astype("float16")]]

    sample = add_text_columns(texts, "text", "vector binary", vectors).select("id", "label", "vector").orderBy("id").toArrow()
    weighted = np.frombuffer(b"".join(sample["vector"].to_pylist()), "float16").reshape(-1, TERMS).astype("float32")
    return QualityVotes(weighted, sample["label"].to_numpy(), weights)


def score_quality(docs: DataFrame, votes: QualityVotes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is for the text.

    A NULL text counts as empty, and an empty one is compared like any other.
    A column named ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(votes)
    return add_text_columns(docs, text_col, "score double", lambda texts: [model.value.scores(texts)])


def document_quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    votes = fit_quality_votes(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, votes).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"))
