import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from payables.llm.logistic import Logistic
from payables.llm.toxicity import PATTERNS, Grammar


def made_up_tables(spark, folder):
    draw = random.Random(21)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = {i: " ".join(word() for _ in range(60)) for i in range(0, 400)}
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    for i, _, toxic in labels:
        if toxic:
            texts[i] += " you blorfing snark."  # made-up insults
    item = " ".join(word() for _ in range(15))
    texts[301] += f" blorfing {texts[301]}"
    texts[302] = texts[303] = texts[302]
    texts[304] += f" {item} and more"
    texts[305] += " mail someone@mail.example.org now"
    rows = [(i, t, "en", f"s{i % 7}", len(t)) for i, t in texts.items()] + [(1000, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_every_decision_takes_effect_and_clean_documents_stay(spark, tmp_path):
    folder = str(tmp_path)
    texts = made_up_tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns
    kept = {r.doc_id: r for r in docs.collect()}
    gone = {i for i in range(300) if i % 4 == 0} | {301, 303, 304}
    assert set(kept) == set(texts) - gone | {1000}
    assert kept[305].text.endswith("mail [EMAIL] now") and kept[305].n_chars == len(kept[305].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(kept)


def test_what_counts_as_toxic_is_left_out(spark, tmp_path, monkeypatch):
    made_up_tables(spark, str(tmp_path))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    width = len(PATTERNS) + 3
    for score, left in ((0.4, 0), (0.2, 1)):
        model = Logistic(np.zeros(width), np.ones(width), np.append(np.log(score / (1 - score)), np.zeros(width)))
        monkeypatch.setattr(corpus_pipeline, "train_grammar", lambda *_: Grammar({}, model))
        assert corpus_pipeline.drop_toxic_documents(spark, docs, str(tmp_path)).count() == left


def test_decisions_hold_for_rows_without_an_id_and_for_repeated_rows(spark, tmp_path):
    texts = made_up_tables(spark, str(tmp_path))
    item = spark.read.parquet(f"{tmp_path}/benchmark.parquet").first().text
    copied, other, leaked = texts[350], texts[351], f"{texts[352]} {item}"
    rows = [(None, copied), (7, copied), (7, copied), (9, copied), (None, leaked), (8, leaked), (7, other), (None, texts[353]), (None, texts[353])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert once.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=str) == sorted([(7, copied), (8, leaked), (7, other), (None, texts[353])], key=str)
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.count() == 7 and clean.where(F.contains("text", F.lit(item))).isEmpty()


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.isEmpty()
