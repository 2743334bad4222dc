import random

import pytest

from payables.functions.storage import WorkingTables
from payables.llm import shared_substrings
from payables.llm.shared_substrings import without_shared_substrings


def by_definition(rows, size):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            if i is not None:
                first[data[at : at + size]] = min(i, first.get(data[at : at + size], i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - size + 1):
            if i is not None and first[data[at : at + size]] < i:
                gone.update(range(at, at + size))
        starts = [at for at in sorted(gone) if at - 1 not in gone]
        stops = [at + 1 for at in sorted(gone) if at + 1 not in gone]
        out.append((i, len(data), list(zip(starts, stops)), bytes(b for at, b in enumerate(data) if at not in gone)))
    return sorted(out, key=str)


def pieces(seed):
    """Texts put together from parts of one common text, runs of few characters, and text of their own."""
    draw = random.Random(seed)
    common = "".join(draw.choices("abc é\n", k=3000))
    rows = []
    for i in range(250):
        parts = []
        for _ in range(draw.randint(0, 8)):
            at = draw.randrange(2900)
            parts.append(draw.choice([common[at : at + draw.randint(20, 120)], "a" * draw.randint(1, 200), "ab" * draw.randint(1, 90), "".join(draw.choices("abcdefgh", k=60))]))
        rows.append((draw.choice([i, i, i, None, i - 1]), draw.choice(["".join(parts)] * 20 + [None])))
    return rows


@pytest.mark.parametrize("listed, block", [(4096, 1 << 18), (1, 1000)])
def test_removal_equals_a_comparison_of_all_strings(spark, monkeypatch, listed, block):
    monkeypatch.setattr(shared_substrings, "LISTED_STRETCHES", listed)
    monkeypatch.setattr(shared_substrings, "BLOCK_BYTES", block)
    rows = pieces(3)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, anchor int")
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in without_shared_substrings(df).collect()]
    assert sorted(found, key=str) == by_definition(rows, 50)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, "x" * 60), (1, "x" * 60), (None, "x" * 60), (2, "x" * 49), (3, None)], "doc_id long, text string")
    assert all(not r.removed for r in without_shared_substrings(df).collect())
    assert without_shared_substrings(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        without_shared_substrings(df, min_bytes=20)


def test_stretches_are_compared_in_parts(spark, monkeypatch):
    sizes = []
    save = WorkingTables.save

    def counted(self, df, name, **options):
        saved = save(self, df, name, **options)
        if name == "different":
            sizes.append(saved.count())
        return saved

    monkeypatch.setattr(WorkingTables, "save", counted)
    draw = random.Random(5)
    common = "".join(draw.choices("abcdefgh ", k=9000))
    rows = [(i, common[at : at + 600]) for i, at in enumerate(draw.choices(range(8400), k=60))]
    without_shared_substrings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert 0 < max(sizes) < sum(sizes) / 2
