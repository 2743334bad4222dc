import random
from collections import defaultdict

from payables.llm import near_paragraphs as module
from payables.llm.near_paragraphs import near_paragraphs, similarity
from payables.llm.repeated_passages import without_repeated_passages

SCHEMA = "id long, text string"


def made_up_words(draw, count):
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(count)]


def edited(draw, words, edits):
    words = list(words)
    for at in draw.sample(range(len(words)), edits):
        words[at] = "".join(draw.choices("xyz", k=6))
    return words


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(50):  # small families, some of which are too far apart
        base = made_up_words(draw, draw.randint(55, 160))
        texts += [edited(draw, base, draw.randint(0, 3)) for _ in range(3)]
    crowd = made_up_words(draw, 120)  # more near copies than are compared in pairs
    texts += [edited(draw, crowd, draw.randint(1, 2)) for _ in range(120)]
    shared = made_up_words(draw, 40)  # a common passage in paragraphs that are otherwise different
    texts += [made_up_words(draw, 30) + shared + made_up_words(draw, 30) for _ in range(60)]
    draw.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    want = groups([(a, b) for a in range(len(texts)) for b in range(a) if similarity(texts[a], texts[b]) >= 0.8], range(len(texts)))
    members = defaultdict(set)
    for n, first in want.items():
        members[first].add(texts[n])
    want = {n: first for n, first in want.items() if len(members[first]) > 1}
    got = {r.id: r.first_id for r in near_paragraphs(spark.createDataFrame(list(enumerate(texts)), SCHEMA), 51).collect()}
    assert len(want) > 150
    assert set(got) <= set(want)
    assert sum(got.get(n) == first for n, first in want.items()) >= 0.98 * len(want)


def test_near_copies_in_crowded_bands_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(module, "PAIRED_GROUP", 1)
    draw = random.Random(8)
    # A made-up chain: each text is close to the next one only.
    texts, words = [], made_up_words(draw, 100)
    for at in range(150):
        for place in (at * 7 % 50, at * 7 % 50 + 50):
            words[place] = "".join(draw.choices("xyz", k=8))
        texts.append(" ".join(words))
    assert all(similarity(a, b) >= 0.8 for a, b in zip(texts, texts[1:]))
    found = near_paragraphs(spark.createDataFrame(list(enumerate(texts)), SCHEMA), 51).collect()
    assert {r.id: r.first_id for r in found} == dict.fromkeys(range(150), 0)


def test_an_edited_paragraph_stays_in_the_first_document_alone(spark):
    draw = random.Random(4)
    paragraph = made_up_words(draw, 80)
    changed = [*paragraph[:40], "other", *paragraph[41:]]
    own = [" ".join(made_up_words(draw, 20)) for _ in range(3)]
    docs = [(1, f"{own[0]}\n{' '.join(paragraph)}"), (2, f"{' '.join(changed).upper()}\n{own[1]}"), (3, own[2]), (4, None), (None, " ".join(changed))]
    rows = {r.id: r for r in without_repeated_passages(spark.createDataFrame(docs, SCHEMA), id_column="id").collect()}
    assert {i: r.text for i, r in rows.items()} == {1: docs[0][1], 2: own[1], 3: own[2], 4: None, None: docs[4][1]}
    assert [tuple(p) for p in rows[2].passages] == [(0, 80)]


def test_odd_rows(spark):
    text = " ".join(made_up_words(random.Random(5), 60))
    docs = [(1, None), (2, ""), (3, "a b"), (4, text), (4, text), (5, text), (6, f"\n\n{text}\n \n")]
    assert near_paragraphs(spark.createDataFrame(docs, SCHEMA), 51).collect() == []
    assert near_paragraphs(spark.createDataFrame([], SCHEMA), 51).collect() == []
