import random

from payables.llm.repeated_passages import repeated_passages, without_repeated_passages


def made_up_words(draw, count):
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(count)]


def test_every_passage_of_51_words_is_found_and_short_ones_never(spark):
    draw = random.Random(6)
    docs, shared_with = [], {}
    for pair in range(60):
        length = 51 if pair % 2 else 19
        passage = made_up_words(draw, length)
        for side in range(2):
            before, after = made_up_words(draw, draw.randint(0, 90)), made_up_words(draw, draw.randint(0, 90))
            text = draw.choice([" ", "\n", "\t "]).join([*before, *[w.upper() if side else w for w in passage], *after])
            docs.append((2 * pair + side, text, True))
            shared_with[2 * pair + side] = 2 * pair if length == 51 else None
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string, repeated boolean")).collect()
    assert {r.doc_id: r.cluster_id for r in rows} == shared_with
    for r in rows:
        assert r.repeated == (shared_with[r.doc_id] is not None)
        assert r.n_removed == (r.n_repeated if r.doc_id % 2 else 0)


def test_one_copy_of_each_run_stays(spark):
    draw = random.Random(7)
    a, b = " ".join(made_up_words(draw, 80)), " ".join(made_up_words(draw, 80))
    docs = [(1, a), (2, f"{a} {b}"), (3, b), (4, b), (5, "x " * 300)]
    rows = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[1].n_removed == 0 and rows[1].n_repeated > 0
    assert 0 < rows[2].n_removed < rows[2].n_repeated
    assert rows[3].n_removed == rows[3].n_repeated == rows[4].n_removed > 0
    assert {rows[i].cluster_id for i in (1, 2, 3, 4)} == {1}
    assert not rows[5].repeated


def test_odd_rows(spark):
    text = " ".join(made_up_words(random.Random(1), 60))
    docs = [(1, None), (2, ""), (3, "a b"), (4, text), (4, text), (None, text)]
    rows = {r.doc_id: r.repeated for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows == {1: False, 2: False, 3: False, 4: False}
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_passages_are_removed_from_their_first_word_to_their_last(spark):
    draw = random.Random(8)
    passage, short = made_up_words(draw, 70), made_up_words(draw, 50)
    parts = {i: (made_up_words(draw, 33), made_up_words(draw, 12)) for i in range(1, 5)}
    docs = [(i, "\n".join([" ".join(a), " ".join(passage), " ".join(b), " ".join(short)])) for i, (a, b) in parts.items()]
    docs += [(4, "another text with this id"), (None, docs[0][1]), (9, None)]
    rows = without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs)
    got = sorted((r.doc_id or 0, r.text or "", [tuple(p) for p in r.passages]) for r in rows)
    want = [(0, docs[0][1], []), (1, docs[0][1], []), (4, docs[4][1], []), (9, "", [])]
    want += [(i, "\n".join([" ".join(a), " ".join(b), " ".join(short)]), [(33, 103)]) for i, (a, b) in parts.items() if i > 1]
    assert got == sorted(want)
