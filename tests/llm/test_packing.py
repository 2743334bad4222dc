import random
from collections import defaultdict

from pyspark.sql import functions as F

from payables.llm.packing import best_fit, bitmaps, pack_sequences
from payables.llm.queries import packed_sequences


def slow_best_fit(sizes, conflicts, capacity):
    """Look at every bin for the tightest one that allows the item."""
    bins, placed = [], [None] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(left - sizes[i], b) for b, (left, held) in enumerate(bins) if left >= sizes[i] and not held & conflicts[i] and left]
        b = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append((capacity, 0))
        bins[b] = (bins[b][0] - sizes[i], bins[b][1] | conflicts[i])
        placed[i] = b
    return placed


def test_finds_the_tightest_allowed_bin():
    draw = random.Random(9)
    for _ in range(200):
        n = draw.randint(0, 60)
        sizes = [draw.randint(1, 50) for _ in range(n)]
        conflicts = bitmaps([draw.choice([None, *"abcde"]) for _ in range(n)], [draw.choice([None, *range(20)]) for _ in range(n)])
        assert [b for b, _ in best_fit(sizes, conflicts, 50)] == slow_best_fit(sizes, conflicts, 50)


def test_every_document_is_placed_once_without_conflicts(spark):
    draw = random.Random(10)
    rows = [(i, draw.choice([None, 0, draw.randint(1, 350)]), draw.choice([None, "hot", "hot", *"abcdefg"]), draw.choice([None, 1, 2, 3, i]), 1) for i in range(900)]
    rows += [rows[5], rows[5], (None, 3, "x", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long, sequence int")
    placed = pack_sequences(docs, F.col("size"), F.col("source"), F.col("cluster"), 100, group=200).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r.sequence].append(r)
        pieces[r.doc_id].append((r.start, r["size"]))
    by_id = {r[0]: r for r in rows}
    for held in sequences.values():
        assert sum(r["size"] for r in held) <= 100
        assert sorted(r.position for r in held) == list(range(len(held)))
        for column in (2, 3):
            values = [v for r in held if (v := by_id[r.doc_id][column]) is not None]
            assert len(values) == len(set(values))
    for doc_id, (_, size, *_) in by_id.items():
        copies = sum(r[0] == doc_id for r in rows)
        assert sum(n for _, n in pieces[doc_id]) == copies * max(size or 1, 1)
    assert pack_sequences(docs.limit(0), F.col("size"), F.col("source"), F.col("cluster"), 100).collect() == []


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    draw = random.Random(13)
    text = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    docs = [(1, text, "a"), (2, text.upper(), "b"), (3, "something else", "c"), (None, "no id", "d")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = {r.doc_id: r.sequence for r in packed_sequences(spark, str(tmp_path)).collect()}
    assert len(placed) == 4 and placed[1] != placed[2]
    assert len(set(placed.values())) == 2


def test_a_table_stored_by_source_is_packed_as_well_as_a_mixed_one(spark):
    docs = spark.createDataFrame([(i, 25, f"s{i // 100}") for i in range(800)], "doc_id long, size long, source string").coalesce(1)
    placed = pack_sequences(docs, F.col("size"), F.col("source"), F.lit(None), 100, group=100)
    assert placed.select("sequence").distinct().count() < 300
