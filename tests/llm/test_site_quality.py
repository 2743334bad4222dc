import random

from pyspark.sql import functions as F

from payables.llm.site_quality import FEATURES, site_quality, text_features


def made_up_corpus():
    draw = random.Random(12)
    words = ["river", "old", "bridge", "town", "spring", "the", "of", "a", "flood", "winter"]
    rows, labels = [], []
    for i in range(1200):
        host = draw.choice(["good.example", "bad.example"] + ["mixed.example"] * 3)
        good = draw.random() < {"good.example": 0.97, "bad.example": 0.1}.get(host, 0.6)
        text = " ".join(draw.choices(words, k=40)) + "."
        if not good:
            text = text.replace(" ", draw.choice([" | ", "$$$ ", "!! "]))
        if i % 9 == 0:
            text = "a b c."  # says nothing about quality
        rows.append((i, text, host, draw.choice("xy")))
        labels.append((i, int(good)))
    rows += [(2000, "a b c.", "good.example", "x"), (2001, "a b c.", "bad.example", "x"), (2002, "a b c.", "new.example", "x"),
             (2003, None, None, None), (2003, None, None, None), (None, "", "good.example", None)]
    return rows, labels


def test_text_and_site_both_count(spark):
    rows, labels = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    judged = site_quality(docs, spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, quality int"), F.col("host"), F.col("path")).collect()
    assert len(judged) == len(rows)
    by_id = {r.doc_id: r for r in judged}
    held_out = [(by_id[i].kept, bool(good)) for i, good in labels if i % 3 == 0 and i % 9]
    assert sum(a == b for a, b in held_out) > 0.95 * len(held_out)
    assert by_id[2000].quality > by_id[2002].quality > by_id[2001].quality
    shares = {r.host_share for r in judged}
    assert min(shares) < by_id[2002].path_share < max(shares)


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", "h", "p")], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.text_quality for r in site_quality(docs, labels, F.col("host"), F.col("path")).collect()] == [0.5]
    assert site_quality(docs.limit(0), labels, F.col("host"), F.col("path")).collect() == []


def test_repeated_words_count_wherever_they_stand():
    distinct = lambda words: text_features(" ".join(words))[FEATURES.index("distinct")]
    varied = [f"w{i % 200}" for i in range(1000)]
    assert distinct(varied) == distinct(varied[:200]) == distinct(varied[:730]) == 1
    assert distinct(varied[:200] + ["again", "and"] * 400) < 0.3
    assert distinct([]) == 0
