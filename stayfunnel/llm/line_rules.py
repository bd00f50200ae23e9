"""Line-first cleaning of web text.

Every line is judged on its own by punctuation, navigation, repetition and
boilerplate rules. Lines that fail are removed, and a document that loses too much of its
text that way is rejected, as is one that is very short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import add_text_columns, read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Marks that separate the entries of menus and link lists.
SEPARATORS = ("|", "»", "›", "•", "·")
#: Phrases of page furniture; a line of at most BOILERPLATE_WORDS words that holds one is dropped.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|accept cookies|privacy policy|terms of (?:use|service)"
    r"|enable javascript|lorem ipsum|click here|sign up for our newsletter|share this (?:page|article)"
    r"|skip to (?:main )?content", re.IGNORECASE)
BOILERPLATE_WORDS = 30
SENTENCE_MARK = re.compile(r"[.!?,;:…。！？]")

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: A document is kept if at least this share of its words is in lines that pass.
MIN_WORDS_LEFT = 0.5

_MEASURES = ("clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, n_words_left long, n_lines_removed long")


def line_fault(line: str) -> str | None:
    """The rule that a line fails, if any."""
    split = line.split()
    words = len(split)
    if words >= 4 and sum(line.count(c) for c in SEPARATORS) >= 0.2 * words:
        return "navigation"
    if words >= 4 and line.count("!!") >= 0.3 * words:
        return "punctuation"
    if sum(line.count(c) for c in SYMBOLS) >= 0.5 * words and words >= 4:
        return "punctuation"
    if words >= 40 and not SENTENCE_MARK.search(line):
        return "punctuation"
    if words >= 10 and sum(map(str.__eq__, split, split[1:])) >= 0.3 * words:
        return "repetition"
    if words <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), "uint64", len(words))
    # equal windows have equal hashes, so no repeated hash means no repeated window
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.zeros(n, "uint64")
    for i in range(window):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[i:i + n]
    order = np.sort(hashes)
    if not (order[1:] == order[:-1]).any():
        return 0
    # exact: windows of 1, 2, 4, ... words are numbered from pairs of shorter ones
    rank, length = ids.astype("int64"), 1
    while length < window:
        step = min(length, window - length)
        pair = rank[:len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
        rank, length = np.unique(pair, return_inverse=True)[1], length + step
    found = np.bincount(rank)[rank] > 1
    covered = np.zeros(len(words) + 1, "int64")
    np.add.at(covered, np.flatnonzero(found), 1)
    np.add.at(covered, np.flatnonzero(found) + window, -1)
    return int((covered.cumsum() > 0).sum())


def measure(text: str) -> tuple:
    """The cleaned text and the measures of one document, as in ``_MEASURES``."""
    raw = text.encode()  # bytes.split() divides at ASCII white space only
    words = raw.split()
    kept, seen, removed, left, repeated = [], set(), 0, 0, 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        if n:
            repeated += line in seen
            seen.add(line)
            if line_fault(line):
                removed += 1
                continue
            left += n
        kept.append(line)
    return ("\n".join(kept), len(words), len(text) - sum(text.count(c) for c in WHITE_SPACE),
            sum(text.count(c) for c in SYMBOLS), repeated, repeated_words(words), left, removed)


def clean_lines(docs: DataFrame, text_col: str = "text", min_words_left: float = MIN_WORDS_LEFT) -> DataFrame:
    """``docs`` with the cleaned text, its measures and the verdict ``kept``.

    New columns: ``clean_text`` (the lines that pass), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_words_left``, ``n_lines_removed``, ``base_failed`` (very short or
    repetitive) and ``kept``. Columns of ``docs`` with these names are
    replaced; all others stay. A NULL text counts as empty, and an empty one
    is rejected. Repeated rows get equal verdicts; an empty table stays empty.
    """
    measured = add_text_columns(docs, text_col, _MEASURES, lambda texts: list(zip(*map(measure, texts))))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words_left") >= min_words_left * F.col("n_words"))))


def document_quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "base_failed", "kept", "n_words_left", "n_lines_removed")
