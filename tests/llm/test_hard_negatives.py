import math
import random

import numpy as np
from pyspark.sql import functions as F

from payables.llm import hard_negatives as module
from payables.llm.hard_negatives import CoverTree, hard_negatives


def by_definition(rows, positives, negatives):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, query) in usable.items():
        if anchor % 10:
            continue
        score = {i: sum(a * b for a, b in zip(query, v)) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for positive in [i for i in order if usable[i][0] == label and i != anchor][:positives]:
            fits = [i for i in order if usable[i][0] != label and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            out += [(anchor, positive, n + 1, i, score[positive], score[i]) for n, i in enumerate(fits[:negatives])]
    return sorted(out)


def made_up_vectors(count):
    draw = random.Random(8)
    middles = [[draw.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(count):
        label = draw.randrange(5)
        vector = [m + draw.gauss(0, 0.2) for m in middles[draw.choice([label, 0])]]
        rows.append((i, [0.5] * 6 if i % 4 == 0 else vector, label))  # a quarter of all rows are equal
    rows[3] = (3, None, 1)
    rows[5] = (5, [0.1, None] + [0.1] * 4, 1)
    rows[7] = (7, [float("nan")] * 6, 1)
    rows[9] = (9, [float("inf")] * 6, 1)
    rows[11] = (11, rows[11][1], None)
    rows[13] = (13, [0.9, 0.9], 1)  # shorter than the others
    return rows


def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ROWS", 20)
    rows = made_up_vectors(600)
    df = spark.createDataFrame([(*r, "x") for r in rows + rows[:40]], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == by_definition(rows, 3, 4)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_every_row_lies_in_the_balls_above_it():
    points = np.floor(np.random.default_rng(2).normal(0, 50, (700, 8)))
    tree = CoverTree(points, np.arange(700))
    lifted = np.column_stack([points, np.sqrt((points**2).sum(1).max() - (points**2).sum(1))])

    def rows_below(node):
        children, middles, radii, members = tree.nodes[node]
        below = [members]
        for child, middle, radius in zip(children, middles, radii):
            rows = rows_below(child)
            assert (np.linalg.norm(lifted[rows] - lifted[middle], axis=1) <= radius + 1e-6).all()
            below.append(rows)
        return np.concatenate(below)

    assert sorted(rows_below(0)) == list(range(700))
