"""Paragraphs that are near copies of each other, by MinHash bands and exact Jaccard similarity.

A paragraph is a line of text.  It is stood for by the smallest values that a
number of hash functions take over its runs of five words.  These are cut into
bands; two paragraphs that agree in a whole band are candidates.  With bands of
three values each, eight bands miss three in a thousand pairs of similarity
0.8, and fewer of closer ones.

Paragraphs with equal words are one node, however many documents have them.
Few paragraphs with a band in common are compared in pairs.  Where many have
it, they must agree in a second band as well.  What is crowded even then is
compared with one leader for each pair of bands, so that each paragraph takes part
in a fixed number of comparisons; as every pair of bands has a leader of its
own, near copies are tied together by many of them.  What this may miss is found
exactly: two texts of similarity 0.8 share one of the rarest fifth of their runs
of words, so crowded paragraphs that are not tied together yet are compared
wherever they have such a run in common.

Candidates count only if the similarity of their texts is high enough.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.components import connected_components
from payables.functions.skew import LISTED_KEYS, join_dealt
from payables.functions.storage import WorkingTables
from payables.llm.texts import map_texts
from payables.llm.word_runs import MIX, first_place, run_hashes, word_hashes

SHINGLE_WORDS = 5
BANDS = 8
BAND_VALUES = 3
#: Different paragraphs with a band in common up to which they are compared in pairs.
PAIRED_GROUP = 32

_PARAGRAPHS = pa.schema(
    [("id", pa.int64()), ("place", pa.int64()), ("length", pa.int64()), ("paragraph", pa.int64()), ("bands", pa.list_(pa.int64()))]
)
_PARAGRAPHS_DDL = "id long, place long, length long, paragraph long, bands array<long>"
_TEXTS = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("words", pa.string())])
_RUNS = pa.schema([("paragraph", pa.int64()), ("runs", pa.int64()), ("run", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def long_lines(text: str, min_words: int) -> list[tuple[int, list[bytes]]]:
    """Number of the first word, and the words in lower case, of each line of ``min_words`` words or more."""
    found, at = [], 0
    for line in text.encode().lower().split(b"\n"):
        words = line.split()
        if len(words) >= min_words:
            found.append((at, words))
        at += len(words)
    return found


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of :data:`BANDS` keys for the shingle hashes from each of ``starts`` to the next."""
    keys = np.zeros((len(starts), BANDS), np.uint64)
    draw = np.random.default_rng(5).integers(1, 1 << 63, (BANDS, BAND_VALUES), np.uint64)
    for band, seeds in enumerate(draw):
        key = np.full(len(starts), band + 1, np.uint64)
        for seed in seeds:
            key = (key ^ np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)) * MIX
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys


def _paragraphs(batch, texts, min_words):
    out = {name: [] for name in ("id", "place", "length", "paragraph")}
    shingles = []
    for document, text in zip(batch.column("id").to_pylist(), texts):
        first = None
        for at, words in long_lines(text, min_words):
            first = first_place(text) if first is None else first
            out["id"].append(document)
            out["place"].append(first + at)
            out["length"].append(len(words))
            out["paragraph"].append(xxhash.xxh64_intdigest(b" ".join(words)))
            shingles.append(run_hashes(word_hashes(words), SHINGLE_WORDS))
    out["paragraph"] = np.array(out["paragraph"], np.uint64).view(np.int64)
    out["bands"] = pa.array([], _PARAGRAPHS.field("bands").type)
    if shingles:
        starts = np.cumsum([0, *map(len, shingles[:-1])])
        keys = band_keys(np.concatenate(shingles), starts).view(np.int64)
        out["bands"] = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
    return out


def _texts(batch, texts, min_words):
    rows = [
        (document, first_place(text) + at, b" ".join(words).decode())
        for document, text in zip(batch.column("id").to_pylist(), texts)
        for at, words in long_lines(text, min_words)
    ]
    return dict(zip(_TEXTS.names, map(list, zip(*rows)))) if rows else {name: [] for name in _TEXTS.names}


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of the sets of five-word shingles."""
    one, other = ({tuple(w[i : i + SHINGLE_WORDS]) for i in range(max(1, len(w) - SHINGLE_WORDS + 1))} for w in (a.split(" "), b.split(" ")))
    shared = len(one & other)
    return shared / (len(one) + len(other) - shared)


def _similar(batches, least):
    for batch in batches:
        texts = zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist())
        close = pa.array([similarity(a, b) >= least for a, b in texts], pa.bool_())
        yield batch.select(_LINKS.names).filter(close)


def _runs(batches):
    for batch in batches:
        found = [np.unique(run_hashes(word_hashes(words.encode().split(b" ")), SHINGLE_WORDS)) for words in batch.column("words").to_pylist()]
        if found:
            sizes = np.array([len(runs) for runs in found])
            paragraphs = np.repeat(batch.column("paragraph").to_numpy(), sizes)
            yield pa.record_batch([paragraphs, np.repeat(sizes, sizes), np.concatenate(found).view(np.int64)], schema=_RUNS)


def untied_candidates(words: DataFrame, reached: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` of paragraphs in different groups, with all those of similarity ``least`` among them.

    ``words`` has ``paragraph`` and ``words``, ``reached`` the ``component`` of the
    paragraphs that have links.  With runs in one order for all texts, rare ones
    first, similar texts have one in common before the last ``least`` of either.
    """
    runs = words.mapInArrow(_runs, "paragraph long, runs long, run long")
    counts = runs.groupBy("run").agg(F.count("*").alias("n"))
    order = Window.partitionBy("paragraph").orderBy("n", "run")
    rare = join_dealt(runs, counts, ["run"], "paragraph").withColumn("rank", F.row_number().over(order))
    rare = rare.where((F.col("rank") <= F.col("runs") - F.ceil(F.col("runs") * least - 1e-9) + 1) & (F.col("n") > 1))
    rare = rare.join(reached, "paragraph", "left").select("run", "paragraph", F.coalesce("component", "paragraph").alias("tied"))
    # Most holders of a run are tied together already: only the others are compared, with all.
    most = rare.groupBy("run").agg(F.mode("tied").alias("most"), F.min("tied").alias("low"), F.max("tied").alias("high")).where("low < high")
    held = join_dealt(rare, most.select("run", "most"), ["run"], "paragraph")
    others = held.where("tied != most").select("run", F.col("paragraph").alias("other"), F.col("tied").alias("other_tied"))
    met = held.join(others, "run").where("tied != other_tied")
    return met.select(F.least("paragraph", "other").alias("a"), F.greatest("paragraph", "other").alias("b")).distinct()


def _grouped(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs from keys that few paragraphs have, and the rows of crowded keys with the key's ``leader``."""
    # Leaders are drawn anew for each key.
    leader = F.min(F.struct(F.xxhash64("key", "paragraph"), "paragraph")).getField("paragraph").alias("leader")
    groups = keyed.groupBy("key").agg(F.count("*").alias("n"), leader).where("n > 1")
    shared = join_dealt(keyed, groups, ["key"], "paragraph")
    few = shared.where(F.col("n") <= PAIRED_GROUP).groupBy("key").agg(F.sort_array(F.collect_list("paragraph")).alias("all"))
    pairs = few.select("all", F.posexplode("all").alias("at", "a")).select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    return pairs, shared.where(F.col("n") > PAIRED_GROUP)


def candidates(distinct: DataFrame, tables: WorkingTables) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of different paragraphs to compare, from ``(paragraph, bands)``, and the paragraphs in crowded bands."""
    pairs, crowded = _grouped(distinct.select("paragraph", F.explode("bands").alias("key")))
    crowded = tables.save(crowded.select("paragraph").distinct(), "crowded")
    two = [F.xxhash64(F.col("bands")[i], F.col("bands")[j]) for i in range(BANDS) for j in range(i)]
    finer = distinct.join(crowded, "paragraph", "left_semi").select("paragraph", F.explode(F.array(*two)).alias("key"))
    more, led = _grouped(finer)
    led = led.where("paragraph != leader").select(F.least("paragraph", "leader").alias("a"), F.greatest("paragraph", "leader").alias("b"))
    return pairs.unionByName(more).unionByName(led).distinct(), crowded


def near_paragraphs(rows: DataFrame, min_words: int, least: float = 0.8) -> DataFrame:
    """Where paragraphs stand that are near copies of others, with the first of their kind.

    ``rows`` has ``id`` (long, not NULL) and ``text``.  The result has ``id``,
    ``place`` and ``length`` of each paragraph of ``min_words`` words or more
    that hangs together, over links of similarity ``least``, with one that has
    other words; and ``first_id`` and ``first_place`` of the one with the
    smallest id.  Groups within a single document are left out.
    """
    tables = WorkingTables(rows.sparkSession, "near-paragraphs")
    found = tables.save(map_texts(rows, "text", partial(_paragraphs, min_words=min_words), _PARAGRAPHS, _PARAGRAPHS_DDL), "paragraphs")
    first = F.min(F.struct("id", "place")).alias("first")
    distinct = tables.save(found.groupBy("paragraph").agg(first, F.min("bands").alias("bands")), "distinct")
    pairs, crowded = candidates(distinct, tables)
    pairs = tables.save(pairs, "pairs")

    # One place of each paragraph to compare, where its words are read.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("paragraph")).unionByName(crowded).distinct()
    wanted = tables.save(distinct.join(ends, "paragraph").select("paragraph", "first.id", "first.place"), "wanted")
    few = wanted.count() <= LISTED_KEYS
    holders = wanted.select("id").distinct()
    holding = rows.join(F.broadcast(holders) if few else holders, "id", "left_semi")
    texts = map_texts(holding, "text", partial(_texts, min_words=min_words), _TEXTS, "id long, place long, words string")
    words = tables.save(texts.join(F.broadcast(wanted) if few else wanted, ["id", "place"]).select("paragraph", "words").dropDuplicates(["paragraph"]), "words")

    def similar(pairs: DataFrame) -> DataFrame:
        with_a = join_dealt(pairs, words.withColumnsRenamed({"paragraph": "a", "words": "words_a"}), ["a"], "b")
        with_both = join_dealt(with_a, words.withColumnsRenamed({"paragraph": "b", "words": "words_b"}), ["b"], "a")
        return with_both.select("a", "b", "words_a", "words_b").mapInArrow(partial(_similar, least=least), "a long, b long")

    links = tables.save(similar(pairs), "links")
    reached = connected_components(rows.sparkSession, links).withColumnRenamed("node", "paragraph")
    if not crowded.isEmpty():
        untied = untied_candidates(words.join(crowded, "paragraph", "left_semi"), reached, least)
        more = tables.save(similar(untied), "more-links")
        if not more.isEmpty():
            reached = connected_components(rows.sparkSession, links.unionByName(more)).withColumnRenamed("node", "paragraph")
    placed = tables.save(join_dealt(found.drop("bands"), reached, ["paragraph"], "id"), "placed")
    firsts = placed.groupBy("component").agg(first, F.max("id").alias("last_id")).where("first.id < last_id")
    firsts = firsts.select("component", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place"))
    copies = join_dealt(placed, firsts, ["component"], "id").select("id", "place", "length", "first_id", "first_place")
    copies = tables.save(copies, "copies")
    for name in ("paragraphs", "distinct", "crowded", "pairs", "wanted", "words", "links", "placed"):
        tables.drop(name)
    tables.release_shuffles()
    return copies
