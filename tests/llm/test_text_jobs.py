"""Line rules, packing, shards and personal data against plain Python versions."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from stayfunnel.llm import hash_ring, line_rules, packing, personal_data

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PROSE = "The quick brown fox jumps over the lazy dog while nine other animals watch it from the hill, and then they all go home."

# Made up for the tests: odd texts and invented personal data.
ODD_TEXTS = [
    None, "", " \n\t ", "one", PROSE, PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 40,
    "naïve café ☃  x y\x1cz " * 30, "x" * 50_000, ("word%d " * 3000) % tuple(range(3000)),
    "Home | News | Sport | Weather | Contact\n" * 6,
    "mail a.b@c.example.org,x@y.z_d@e.fg or @ @a.b a@b a@.c; host 10.0.0.255 999.1.1.1 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 79927398713 and 41111111111111110000",
    "call +1 (269) 555-3296 or +44 20 7946 0958. +1 2 3", "é☃ iban DE89 3704 0044 0532 0130 00 and GB82WEST12345698765433",
    "ssn 123-45-6789 but also 123-45-6789 " + "." * 60 + " 123-45-6789", "1.2.3.4" * 400, "5 " * 30_000, "a@b.c" * 500,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t, "x", 7) for i, t in enumerate(ODD_TEXTS)] + [(4, PROSE, "x", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, row int")


def plain_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(grams)
    covered = {j for i, g in enumerate(grams) if counts[g] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_line_measures_match_plain_version(odd_docs):
    got = line_rules.clean_lines(odd_docs).collect()
    assert len(got) == len(ODD_TEXTS) + 1
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_rules(r.text)
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].kept is True and by_id[1].kept is False and by_id[11].kept is False and by_id[7].kept is False
    assert by_id[0].clean_text == ""


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=80))
def test_repeated_windows(words):
    assert line_rules.repeated_words(words) == plain_rules(" ".join(words))[4]


def test_failing_lines_are_removed():
    text = f"{PROSE}\nHome | News | Sport | Weather\nAll rights reserved.\nBUY!! THIS!! NOW!! OK!!\nShort line"
    assert line_rules.measure(text)[0] == f"{PROSE}\nShort line"


def test_pieces_and_places(spark, odd_docs):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(TOKENIZER)
    pieces = packing.tokenize_pieces(odd_docs, TOKENIZER).cache()
    assert set(pieces.columns) == {"doc_id", "kept", "row", "piece", "start", "length", "ids"}
    whole = Counter()
    rows = pieces.collect()
    for r in rows:
        assert 1 <= r.length <= 4096 and len(r.ids) == 4 * r.length
    by_doc = {}
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        if r.doc_id not in (4, None):
            assert r.start == len(by_doc.get(r.doc_id, b"")) // 4 == 4096 * r.piece
            by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + bytes(r.ids)
    for i, ids in by_doc.items():
        want = encoder.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, "<u4").tolist() == want, i
    packed = packing.pack(pieces).collect()
    assert len(packed) == len(rows)
    end = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 4096


def test_best_fit_is_near_the_least_number():
    lengths = np.random.default_rng(3).integers(1, 4097, 20_000).tolist()
    bins = packing.OpenSequences(4096, 64)
    for n in lengths:
        bins.place(n)
    assert bins.open <= 64 and bins.begun < 1.05 * sum(lengths) / 4096


def test_shards_are_even_and_gapless(spark, odd_docs):
    many = spark.range(5000).selectExpr("if(id % 3 = 0, null, id) doc_id", "cast(id % 7 as string) text", "id slot")
    for df, shards in ((many, 40), (odd_docs, 6), (odd_docs.limit(0), 4)):
        got = hash_ring.shard_rows(df, ["doc_id"], shards).collect()
        assert len(got) == df.count()
        by = {}
        for r in got:
            by.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(v) == list(range(len(v))) for v in by.values())
        if got:
            sizes = [len(by.get(s, [])) for s in range(shards)]
            assert max(sizes) - min(sizes) <= 1


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    place = lambda n: {r.doc_id: r.shard for r in hash_ring.shard_rows(docs, ["doc_id"], n, slack=0.25).collect()}
    before, after = place(20), place(21)
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def plain_personal_data(text):
    text = text or ""
    luhn = lambda d: sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    spans = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))


def test_personal_data_matches_plain_version(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    got = personal_data.personal_data_job(spark, scratch).collect()
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(ODD_TEXTS):
        r = by_id[i if i != 3 else None]
        plain = plain_personal_data(text)
        assert r.base_sha256 == hashlib.sha256(plain.encode()).hexdigest(), (i, plain, r.spans)
    assert by_id[15].n_iban == 1 and by_id[16].n_ssn == 2


def test_text_with_thousands_of_matches(spark):
    # an invented server log, longer than one block of matches, with identity numbers between
    lines = [f"10.0.{i % 256}.7 +49 170 {i % 900 + 100} 4567; ssn 123-45-{i % 9000 + 1000}, a{i}@b.org" for i in range(1500)]
    df = spark.createDataFrame([("\n".join(lines),)], "text string")
    spans = personal_data.find_personal_data(df).first().pii_spans
    text = "\n".join(lines)
    assert [text[s.start:s.end] for s in spans] == [
        part for i in range(1500) for part in (f"10.0.{i % 256}.7", f"+49 170 {i % 900 + 100} 4567", f"123-45-{i % 9000 + 1000}", f"a{i}@b.org")]
    assert personal_data.mask_personal_data(df).first().text == "\n".join(["[IP] [PHONE]; ssn [SSN], [EMAIL]"] * 1500)


def test_masking(spark):
    df = spark.createDataFrame([("é a@b.org and +1 (269) 555-3296 4111111111111111 or +1 (269) 555-3296, end",), (None,), ("none",)], "text string")
    assert [r.text for r in personal_data.mask_personal_data(df).collect()] == [
        "é [EMAIL] and [PHONE] [CARD] or [PHONE], end", None, "none"]


def test_letters_are_merged_once_whatever_marks_follow():
    coder = packing.WordEncoder(TOKENIZER)
    texts = ["Reservations, reservations. (reservations) été été, ÉTÉ", "reservations! 12, x9 a_b", "", " \n"]
    coder.encode(["reservations, été;"])
    assert {"reservations", "été"} <= coder.known.young.keys()
    want = [e.ids for e in coder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "uint32").tolist() for ids in coder.encode(texts)] == want
