import random

import numpy as np
import pytest

from payables.llm.periodic_runs import periodic_runs, periodic_runs_of


def runs_by_definition(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if stop > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_by_definition():
    draw = random.Random(1)
    for _ in range(3000):
        words = [draw.randrange(draw.choice([1, 2, 3, 5, 20])) for _ in range(draw.randint(0, 90))]
        for _ in range(draw.randint(0, 3)):
            start, period = draw.randrange(len(words) or 1), draw.randint(1, 9)
            for i in range(start, min(len(words), start + draw.randint(1, 60))):
                words[i] = words[start + (i - start) % period]
        for repeats in (3, 4):
            assert periodic_runs_of(np.array(words, np.int64), 6, repeats) == runs_by_definition(words, 6, repeats), words


def test_odd_texts_and_rows(spark):
    long = "a b c " * 40_000
    texts = [None, "", " \n", "one two", "no no no no no no", "x ab ab ab ab ab ab\ty", long, "é É é É é É é É"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no " * 6, 1), (3, "one two", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic_runs(df).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one two"), (3, [], "one two"),
            (4, [(0, 6, 1)], "no"), (5, [(1, 6, 1)], "x ab y"), (6, [(0, 120_000, 3)], "a b c"), (7, [(0, 8, 2)], "é É"),
            (None, [(0, 6, 1)], "no"),
        ],
        key=str,
    )
    assert periodic_runs(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(df, min_repeats=2)
