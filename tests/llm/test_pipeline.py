"""The corpus pipeline on a few documents, with odd rows."""

import corpus_pipeline as cp

# made-up text and personal data


def test_every_stage_and_the_whole_run(spark, scratch):
    text = lambda i: " ".join(f"word{(i + 3) * (k + 7) ** 2 % 9973}" for k in range(150)) + f", a bright end. Write to user{i}@example.org soon."
    passage = "A passage that two quite different documents share, word for word, goes on for a while. " + " ".join(
        f"shared{i}" for i in range(70)) + "."
    rows = [(i, text(i)) for i in range(12)] + [(12, text(3)), (13, text(3).replace("bright", "dark", 1)), (14, ""), (15, None),
            (16, f"{text(16)} First. {passage}"), (17, f"{text(17)} Second: {passage}"), (None, text(18)), (5, text(5)), (19, "BUY!! NOW!! " * 40)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))
    clean = cp.quality_rules(spark, docs, scratch)
    assert clean.columns == docs.columns and ids(clean) == [*range(6), 5, *range(6, 14), 16, 17, None]
    single = cp.near_copies(spark, clean, scratch)
    assert ids(single) == [*range(12), 16, 17, None] and single.columns == docs.columns
    unique = cp.repeated_passages(spark, single, scratch)
    assert ids(unique) == ids(single) and unique.where("text like '%shared3 %'").count() == 0
    masked = cp.personal_data(spark, unique, scratch)
    assert masked.where("text like '%@%'").count() == 0 and masked.where("text like '%[EMAIL]%'").count() == 15
    assert masked.where("n_chars != length(text)").count() == 0
    packed = cp.run(spark, scratch)
    assert ids(packed.where("piece = 0")) == ids(single)
    for _, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_passages_of_51_short_words_go(spark, scratch):
    passage = " ".join(f"{i % 10} {'abcdefg'[i % 7]}" for i in range(26))[:-2]
    rows = [(i, " ".join(f"{end}{k}" for k in range(60)) + f" {passage} {end}") for i, end in enumerate(["left", "right"])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    assert len(passage.split()) == 51 and len(passage) < 400
    assert cp.repeated_passages(spark, docs, scratch).where(f"contains(text, '{passage[:20]}')").count() == 0
