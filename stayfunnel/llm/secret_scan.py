"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

Patterns find assigned passwords and tokens, access key ids and long hex runs.
The network judges every other run of token characters by its own characters
and those around it. It learns from findings of the patterns against ordinary
runs, sees each finding also without its surroundings, and reports a run where
its calibrated probability reaches the threshold that keeps nearly all known
findings of such runs.
"""

from __future__ import annotations

import copy
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import add_text_columns, column_index, read_table, small_slices, text_slices
from stayfunnel.session import fresh_dir

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
#: Kinds of findings in the order in which those with the same start are listed.
KINDS = ["assign", "access", "hex", "learned"]
#: What the network judges.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

#: Characters before, of and after a candidate that the network sees at once; a longer candidate is judged piece by piece.
BEFORE, PIECE, AFTER = 20, 32, 8
WINDOW = BEFORE + PIECE + AFTER
POOLS = [slice(0, BEFORE), slice(BEFORE, BEFORE + PIECE), slice(BEFORE + PIECE, WINDOW)]
FILTERS, WIDTH = 16, 5
#: Examples of the commoner label that one copy of the network learns from in a round, and of the rarer one at least.
SHARE, LEAST = 4096, 256
#: Tasks of a round at most: each sends one network's weights back.
MOST_TASKS = 512
EPOCHS, BATCH, RATE = 5, 128, 0.02
#: Steps of the network's output in one unit.
STEPS = 100
#: Share of the known findings held back from training that a threshold must keep.
RECALL = 0.95
#: Found only by digits, a hex run is as likely a card or account number: no example of a secret.
NUMBER = re.compile(r"[0-9]+")


def pattern_findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed patterns find, in code points, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _uncovered(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Candidates that share no character with a finding."""
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(found) and found[at][1] < m.end():
            reach = max(reach, found[at][2])
            at += 1
        if reach <= m.start():
            yield m.span()


def windows(text: str, start: int, end: int) -> list[bytes]:
    """What the network sees of a candidate: one window a piece; other alphabets' letters become one sign."""
    out = []
    for i in range(start, end, PIECE):
        j = min(i + PIECE, end)
        sides = text[max(0, i - BEFORE):i].rjust(BEFORE), text[i:j].ljust(PIECE, "\0"), text[j:j + AFTER].ljust(AFTER)
        out.append("".join(sides).encode("ascii", "replace"))
    return out


def _codes(seen: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(seen), "uint8").reshape(-1, WINDOW)


def _make_up(codes: np.ndarray) -> np.ndarray:
    """What a candidate is made of: 0 letters, 1 digits, 2 both."""
    inner = codes[:, POOLS[1]]
    digits = ((inner >= ord("0")) & (inner <= ord("9"))).any(1)
    letters = (inner >= ord("A")).any(1)
    return np.where(digits & letters, 2, np.where(digits, 1, 0))


class SecretNetwork:
    """Character convolutions, the greatest response before, in and after the candidate, and a logistic output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 128, FILTERS)).astype("float32")
        self.bias = np.zeros(FILTERS, "float32")
        self.weights = rng.normal(0, 0.3, len(POOLS) * FILTERS).astype("float32")
        self.offset = np.zeros(1, "float32")
        self.scale, self.shift = 1.0, 0.0
        self.thresholds = np.full(3, np.inf)

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        padded = np.pad(codes, ((0, 0), (WIDTH // 2, WIDTH // 2)))
        response = sum(np.take(self.filters[k], padded[:, k:k + WINDOW], axis=0) for k in range(WIDTH))
        where = np.stack([response[:, p].argmax(1) + p.start for p in POOLS], 1)
        top = np.stack([response[:, p].max(1) for p in POOLS], 1)
        return padded, where, np.maximum(top + self.bias, 0)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self._pooled(codes)[2].reshape(len(codes), -1) @ self.weights + self.offset

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        padded, where, top = self._pooled(codes)
        flat = top.reshape(len(codes), -1)
        error = (1 / (1 + np.exp(-(flat @ self.weights + self.offset).clip(-30, 30))) - labels) / len(codes)
        back = (error[:, None] * self.weights).reshape(top.shape) * (top > 0)
        rows, lanes = np.arange(len(codes))[:, None, None], np.arange(FILTERS)
        at = [(padded[rows, where + k].astype("int64") + 128 * k) * FILTERS + lanes for k in range(WIDTH)]
        filters = np.bincount(np.ravel(at), np.tile(back.ravel(), WIDTH), self.filters.size).reshape(self.filters.shape)
        return [filters, back.sum((0, 1)), flat.T @ error, error.sum(keepdims=True)]

    def train(self, codes: np.ndarray, labels: np.ndarray, seed: int = 3) -> None:
        """Logistic loss, by Adam, once over the examples."""
        rng, values, step = np.random.default_rng(seed), self.values(), 0
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        order = rng.permutation(len(codes))
        for i in range(0, len(order), BATCH):
            picked, step = order[i:i + BATCH], step + 1
            for value, slope, mean, square in zip(values, self._gradients(codes[picked], labels[picked]), means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def values(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights, self.offset]

    def calibrate(self, steps: np.ndarray, labels: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> None:
        """Fit probabilities to held-out labels, and to each make-up the highest threshold that keeps :data:`RECALL`.

        The held-out examples come as ``counts`` by step of the output, label and make-up.
        """
        design = np.stack([steps / STEPS, np.ones(len(steps))], 1)
        # targets a little inside 0 and 1 keep the fit finite where the labels are separated
        ones, zeros = counts[labels == 1].sum(), counts[labels == 0].sum()
        target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
        line = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-(design @ line).clip(-30, 30)))
            curve = design.T @ (design * (counts * p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
            line = line + np.clip(np.linalg.solve(curve, design.T @ (counts * (target - p))), -1, 1)
        self.scale, self.shift = line
        found = self._probability(steps)
        order = np.argsort(found, kind="stable")
        for kind in range(len(self.thresholds)):
            own = (labels == 1) & (kinds == kind)
            if counts[own].sum() < 20:
                own = labels == 1
            below = np.cumsum(np.where(own, counts, 0)[order])
            at = np.searchsorted(below, int((1 - RECALL) * (below[-1] - 1)), "right")
            self.thresholds[kind] = max(0.5, found[order][at])

    def steps(self, codes: np.ndarray) -> np.ndarray:
        """The output before calibration in whole steps, so that few numbers count all examples."""
        return np.rint(self.logits(codes).astype("float64").clip(-30, 30) * STEPS).astype("int64")

    def _probability(self, steps: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * (steps / STEPS) + self.shift).clip(-30, 30)))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self._probability(self.steps(codes))

    def accepts(self, codes: np.ndarray) -> np.ndarray:
        if not np.isfinite(self.thresholds).all():
            return np.zeros(len(codes), bool)
        parts = [codes[i:i + 2048] for i in range(0, len(codes), 2048)]
        return np.concatenate([np.zeros(0, bool)] + [self.probabilities(p) >= self.thresholds[_make_up(p)] for p in parts])


def labelled_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``label`` and ``seen``: windows of findings (1) and of ordinary candidates (0) in all texts, each once."""
    at = column_index(docs, text_col)

    def run(batches):
        for part in text_slices(batches, at):
            seen = {0: set(), 1: set()}
            for text in part.column(at).to_pylist():
                found = pattern_findings(text or "")
                for kind, start, end in found:
                    value = ASSIGNED.match(text, start).span(2) if kind == "assign" else (start, end)
                    if not NUMBER.fullmatch(text, *value):
                        seen[1].update(windows(text, *value)[:1])
                for start, end in _uncovered(text or "", found):
                    seen[0].update(windows(text, start, end))
            labels = np.repeat([0, 1], [len(seen[0]), len(seen[1])])
            yield pa.RecordBatch.from_arrays([pa.array(labels, "int32"), pa.array([*seen[0], *seen[1]], "binary")], names=["label", "seen"])

    return docs.mapInArrow(run, "label int, seen binary").distinct()


def _with_bare(codes: np.ndarray) -> np.ndarray:
    """Each window also with nothing around the candidate."""
    bare = codes.copy()
    bare[:, POOLS[0]] = bare[:, POOLS[2]] = ord(" ")
    return np.vstack([codes, bare])


def _shares(examples: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``zeros`` and ``ones``: all examples by label, dealt into shares of about :data:`SHARE` rows of the commoner label.

    Where the rarer label has too few rows for all shares, each of its rows goes to several.
    """
    shares = math.ceil(max(counts.values()) / SHARE)
    copies = {label: min(shares, math.ceil(shares * LEAST / n)) for label, n in counts.items()}
    each = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])))
    dealt = examples.select("label", "seen", each.alias("copy")).select(
        "label", "seen", F.pmod(F.xxhash64("seen", F.lit("share")) + F.col("copy"), F.lit(shares)).alias("share"))
    of = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("seen"))))
    return (dealt.repartition(min(shares, MOST_TASKS), "share").groupBy("share")
            .agg(of(0).alias("zeros"), of(1).alias("ones")))


def _train_round(network: SecretNetwork, shares: DataFrame, seed: int) -> None:
    """Train a copy of the network on each share, and take the mean of the copies."""
    start = shares.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        total, trained = None, 0
        for batch in batches:
            for zeros, ones in zip(batch.column("zeros"), batch.column("ones")):
                known = [_codes(zeros.as_py()), _codes(ones.as_py())]
                if not min(map(len, known)):
                    continue
                most, own = max(map(len, known)), copy.deepcopy(start.value)
                codes = np.vstack([p[np.arange(most) % len(p)] for p in known])  # the rarer label's rows repeat
                own.train(_with_bare(codes), np.tile(np.repeat([0.0, 1.0], most), 2), seed)
                flat = np.concatenate([v.ravel() for v in own.values()]).astype("float64")
                total, trained = flat if total is None else total + flat, trained + 1
        if trained:
            yield pa.RecordBatch.from_arrays([pa.array([trained], "int64"), pa.array([total.tobytes()], "binary")], names=["trained", "total"])

    sums = sorted((r.trained, bytes(r.total)) for r in shares.mapInArrow(run, "trained long, total binary").collect())
    mean = sum(np.frombuffer(total) for _, total in sums) / sum(trained for trained, _ in sums)
    for value in network.values():
        value[...] = mean[:value.size].reshape(value.shape)
        mean = mean[value.size:]


def _outputs(network: SecretNetwork, examples: DataFrame) -> DataFrame:
    """How many examples, with and without their surroundings, have each output step, label and make-up."""
    model = examples.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in small_slices(batches, 2048):
            codes = _with_bare(_codes(batch.column("seen").to_pylist()))
            rows = np.stack([model.value.steps(codes), np.tile(batch.column("label").to_numpy(), 2), _make_up(codes)])
            rows, counts = np.unique(rows, axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c.astype("int64")) for c in (*rows, counts)], names=["step", "label", "kind", "n"])

    return (examples.mapInArrow(run, "step long, label long, kind long, n long")
            .groupBy("step", "label", "kind").agg(F.sum("n").alias("n")))


def fit_network(findings: DataFrame) -> SecretNetwork:
    """Train and calibrate on all rows of :func:`labelled_findings`.

    A quarter of them is held back for calibration. In each round, shares of
    the others are learned side by side and the results averaged, so that no
    task holds more than some shares. Without examples of both labels in both
    parts the network accepts nothing.
    """
    path = fresh_dir(findings.sparkSession, "secret-findings")
    held = F.pmod(F.xxhash64("seen"), F.lit(4)) == 3
    findings.withColumn("held", held).write.parquet(path)
    stored = findings.sparkSession.read.parquet(path)
    counts = {(r.held, r.label): r["count"] for r in stored.groupBy("held", "label").count().collect()}
    network = SecretNetwork()
    if len(counts) < 4:
        return network
    shares = _shares(stored.where(~F.col("held")), {label: counts[False, label] for label in (0, 1)}).persist(StorageLevel.MEMORY_AND_DISK)
    for turn in range(EPOCHS):
        _train_round(network, shares, turn)
    shares.unpersist()
    outputs = _outputs(network, stored.where("held")).orderBy("step", "label", "kind").toPandas()
    network.calibrate(*(outputs[c].to_numpy() for c in ("step", "label", "kind", "n")))
    return network


def find_secrets(docs: DataFrame, network: SecretNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) of every finding.

    They are ordered by start, then as in :data:`KINDS`. NULL texts have none.
    A column named ``secrets`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(texts):
        results, places, seen = [], [], []
        for row, text in enumerate(texts):
            results.append(pattern_findings(text))
            for start, end in _uncovered(text, results[-1]):
                pieces = windows(text, start, end)
                places += [(row, start, end)] * len(pieces)
                seen += pieces
        accepted = np.flatnonzero(model.value.accepts(_codes(seen)))
        for row, start, end in dict.fromkeys(places[i] for i in accepted):
            results[row].append(("learned", start, end))
        return [[[{"kind": k, "start": s, "end": e} for k, s, e in sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))]
                 for found in results]]

    return add_text_columns(docs, text_col, "secrets array<struct<kind:string,start:long,end:long>>", run)


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern findings, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_network(labelled_findings(docs.select("text"))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "learned")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), count("learned"))
