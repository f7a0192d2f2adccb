"""The corpus pipeline on a folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage, item = words(90), words(30)
    texts = [words(100), None, "?!", words(60) + " " + passage, passage + " " + words(60), item + " " + words(40)]
    texts += [texts[0], *(words(80) for _ in range(20))]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(scratch)).collect()}
    assert set(got) == set(range(len(texts))) - {1, 2, 5, 6}
    assert all(r["exact"] for r in got.values())
    assert got[3]["n_tokens"] < got[0]["n_tokens"]


def test_texts_with_letters_stay_when_no_document_has_a_language(spark, scratch):
    rows = [(1, "alder birch", None, "made up", 11), (2, None, None, None, None), (3, "?! 12", None, "made up", 5), (4, "", None, None, 0), (5, "語", None, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "elm fjord grove")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(scratch)).collect()} == {1, 5}


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_an_empty_table_gives_no_rows(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "elm fjord grove")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(scratch)).collect() == []


def test_stages_keep_columns_that_have_the_names_of_results(spark, scratch):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = prose(100)
    texts = [prose(60_000), prose(20) + " " + passage, passage + " " + prose(30), prose(40)]
    extra = "score string, lang_pred int, kept string, n_bytes int, n_removed int, n_spans int, row string, class_id int, contaminated string"
    values = ("s", 1, "k", 2, 3, 4, "r", 5, "c")
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t), *values) for i, t in enumerate(texts)], f"{DOCUMENTS}, {extra}")
    spark.createDataFrame([(1, prose(20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(scratch))
        rows = sorted(docs.collect())
        assert docs.columns == [c.split()[0] for c in f"{DOCUMENTS}, {extra}".split(", ")]
        assert [tuple(r)[5:] for r in rows] == [values] * len(texts)
        docs = docs.checkpoint()
    assert [r["n_chars"] for r in rows] == [len(r["text"]) for r in rows]
    assert rows[0]["text"] == texts[0] and len(rows[1]["text"]) < 130
