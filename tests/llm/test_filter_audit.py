"""The filter audit against a plain simulation of every order."""

import re
from itertools import permutations

from conftest import data_dir
from hypothesis import given, settings, strategies as st

from stayfunnel.llm import filter_audit
from stayfunnel.llm.common import read_table


def plain_audit(docs, labels):
    """Apply the filters one after the other, as a reader of the definition would."""
    least = {}
    for i, text, _ in docs:
        rank = (i is None, i)
        least[text or ""] = min(least.get(text or "", rank), rank)
    failed = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed.append((source or "", i, "".join(name for name, fails in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text), (i is None, i) > least[text]]) if fails)))
    out = {}
    for part in {p for p, _, _ in failed}:
        rows = [(f, labels.get(i, (0, 0))) for p, i, f in failed if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[name] += len(gone)
                fails = sum(name in f for f, _ in rows)
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(f == name for f, _ in rows),
                                                   sum(x[0] == 1 for _, x in gone), sum(x[1] == 1 for _, x in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def check(spark, docs, labels, **options):
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("failed", filter_audit.F.lit("x"))
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.filter_masks(table, **options), known).collect()
    assert len(got) == len({(r.part, r.filter_order, r.step) for r in got})
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == plain_audit(docs, labels)


def test_real_documents(spark):
    docs = [tuple(r) for r in read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, data_dir("sf0.001"), "labels").collect()}
    check(spark, docs, labels)


def test_odd_documents_and_crowded_prefixes(spark):
    # made up for the test: missing cells, repeated rows, and texts with long common beginnings
    header = "All rights reserved. " * 60
    texts = [None, "", " \n", "É" * 300, "#", "A b " * 150, header, header + "x", header + "y", "z" * 200_000]
    docs = [(i, texts[i % len(texts)], [None, "", "a"][i % 3]) for i in range(60)]
    docs += [(None, header, "a"), (None, header, "a"), (None, "alone", None), (7, header + "x", "a"), (7, header + "x", "a"), (7, header + "x", "b")]
    check(spark, docs, {0: (1, 0), 7: (None, 1), 12: (1, 1)}, least_bytes=2000)
    assert not filter_audit.filter_masks(spark.createDataFrame([], "doc_id long, text string, source string")).count()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 9)), max_size=30))
def test_trie_keeps_the_smallest_id_of_each_text(rows):
    trie = filter_audit.TextTrie()
    copies = [i for text, new in rows for i, _, n in trie.insert(text.encode(), new, (), 1) for _ in range(n)]
    least = {t: min(i for u, i in rows if u == t) for t, _ in rows}
    assert {t.decode(): i for t, i, _, _ in trie.originals()} == least
    assert sorted(copies) == sorted(i for t, i in rows if i > least[t])
