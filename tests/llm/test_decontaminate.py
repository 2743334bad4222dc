import random
import re

from payables.llm.decontaminate import benchmark_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_matches(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for at in range(max(1, len(item) - 9)):
            window = item[at : at + 10]
            for i in range(len(doc) - len(window) + 1) if window else ():
                if doc[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(name)
    return len(doc), len(hit), sorted(str(x) for x in found if x is not None)


def made_up_rows():
    draw = random.Random(11)
    vocabulary = ["the", "of", "Ünd", "x1", "a_b", "c-d", "It's", "42", "zeta", "eta", "\x7fq"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for i in range(3, 20)]
    items += [(5, items[0][1]), (None, "rare unlisted item of ten words that has no id at all"), (77, None), (78, " .. ")]
    docs = [(0, None), (1, ""), (2, "...")]
    for i in range(3, 80):
        text = " ".join(draw.choices(vocabulary, k=draw.randint(1, 200)))
        if i % 3 == 0:
            text += ", " + (draw.choice(items)[1] or "").upper() + "! " + text
        docs.append((i, text))
    return docs + [docs[9], docs[9], (None, docs[12][1])], items


def test_matches_looking_at_every_place(spark):
    docs, items = made_up_rows()
    docs_df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i if i is not None else -1, *slow_matches(t, items)) for i, t in docs)
    for block_bytes in (1 << 20, 400):
        rows = benchmark_matches(docs_df, items_df, block_bytes=block_bytes).collect()
        got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words, r.n_hit, r["items"]) for r in rows)
        assert got == want


def test_near_matches(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [
        (1, item),
        (2, "zero one two three CHANGED five six seven eight nine ten"),
        (3, "one two three x y five six seven eight z ten"),
        (4, "one two three x y z six seven q r ten"),
        (5, "ten nine eight seven six five four three two one"),
    ]
    rows = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("a", item)], "item_id string, text string")
    ).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in rows} == {
        1: (["a"], ["a"]), 2: ([], ["a"]), 3: ([], ["a"]), 4: ([], []), 5: ([], []),
    }


def test_near_matches_start_anywhere_in_an_item(spark):
    items = [("long", " ".join(f"w{i}" for i in range(27))), ("short", "five words make this item"), ("tiny", "two words")]
    edited = lambda start: " ".join("CHANGED" if i == start + 4 else f"w{i}" for i in range(start, start + 10))
    docs = [(1, f"before {edited(5)} after"), (2, edited(17)), (3, "five words CHANGED this item"), (4, "five CHANGED make that item"), (5, "two others")]
    rows = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    ).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in rows} == {
        1: ([], ["long"]), 2: ([], ["long"]), 3: ([], ["short"]), 4: ([], []), 5: ([], []),
    }


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_matches(docs, none).collect()] == [(2, 0, [])]
    assert benchmark_matches(docs.limit(0), none).collect() == []
