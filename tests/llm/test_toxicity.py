import random

from pyspark.sql import functions as F

from payables.llm.toxicity import Grammar, drop_toxic, toxicity_scores, train_grammar


def test_transducers_mark_how_a_word_is_used():
    # Made-up insults.
    grammar = Grammar({"blorf$": 2.0, "snark": 3.0})
    assert grammar.accept("you are a blorf") == ("targeted insult", 2.0)
    assert grammar.accept("what a snarkish blorf") == ("insult", 5.0)
    assert grammar.accept("you are not a blorf") == ("negated", 2.0)
    assert grammar.accept("you are not a complete blorf") == ("negated", 2.0)
    assert grammar.accept("you are not a very complete blorf") == ("targeted insult", 2.0)
    assert grammar.accept("she said snarky things") == ("reported", 3.0)
    assert grammar.accept("i will hurt you") == ("threat", 1.0)
    assert grammar.accept("my knees hurt") is None
    assert grammar.accept("blorfs and tables") is None


def made_up_corpus():
    draw = random.Random(13)
    words = ["river", "bridge", "you", "they", "town", "not", "spring", "said", "of", "flood"]
    insults = ["blorf", "snarkling", "snarkhead", "gnitz"]
    rows, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=30)
        toxic = i % 5 == 0
        if toxic:
            text[draw.randrange(30)] = draw.choice(insults).upper()
        rows.append((i, " ".join(text) + ".", 0.5))
        labels.append((i, int(toxic)))
    return rows + [(900, None, 0.0), (901, "", 0.0), (901, "", 0.0), (None, "snarkling", 0.0)], labels + [(5, None), (7000, 1)]


def test_learned_words_separate_held_out_documents(spark):
    rows, labels = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    grammar = train_grammar(docs, labels_df, F.col("doc_id") % 4 != 2)
    scored = toxicity_scores(docs, grammar).collect()
    assert len(scored) == len(rows)
    by_id = {r.doc_id: r.score for r in scored}
    for i, toxic in labels[:600]:
        if i % 4 == 2:
            assert (by_id[i] >= 0.3) == bool(toxic)
    assert by_id[900] == by_id[901] < 0.3 < by_id[None]
    kept = drop_toxic(docs, grammar, 0.3)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score < 0.3 for r in scored)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    grammar = train_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert [r.score for r in toxicity_scores(docs, grammar).collect()] == [0.5]
    assert toxicity_scores(docs.limit(0), grammar).collect() == []
