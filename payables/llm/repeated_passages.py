"""Passages that repeat across documents, wherever in a paragraph they stand.

Whole paragraphs that are near copies of each other are found by MinHash bands
(:mod:`payables.llm.near_paragraphs`).  But a passage is also quoted in the
middle of other text.  So every stretch of ``passage_words`` consecutive words
is looked at as well, in two steps.

First, each stretch is stood for by its smallest run: of the runs of
``run_words`` words in it, the one with the smallest hash.  Neighbouring
stretches mostly share it, which leaves few runs to compare.  Two documents
that have a stretch in common always have its smallest run in common.

Then the stretches around the shared runs are compared as a whole, so that
nothing shorter counts and each passage is known from its first word to its
last.  A stretch stays in the first document that has it and is removed from
the others.  Every word of a passage so stays in some document.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.components import connected_components
from payables.functions.skew import join_dealt
from payables.functions.storage import WorkingTables
from payables.llm.near_paragraphs import near_paragraphs
from payables.llm.texts import map_texts
from payables.llm.word_runs import WORD_BITS, first_place, run_hashes, word_hashes

#: Bits of a hash that make room for a position, so that the smallest hash also says where it is.
_PLACE_BITS = np.uint64(24)

_WORD = re.compile(rb"[^ \t\n\r\x0b\x0c]+")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_LINKS = pa.list_(pa.struct([("start", pa.int64()), ("first_id", pa.int64()), ("first_place", pa.int64())]))
_RUNS = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("run", pa.int64())])
_STRETCHES = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("stretch", pa.int64())])
_FOUND = pa.schema([("id", pa.int64()), ("shared", _SPANS), ("removed", _SPANS), ("links", _LINKS)])
_FOUND_DDL = (
    "id long, shared array<struct<start: long, stop: long>>, removed array<struct<start: long, stop: long>>, "
    "links array<struct<start: long, first_id: long, first_place: long>>"
)


def smallest_runs(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Places of the smallest hash in each ``stretch`` consecutive ones; the last of equal ones."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    places = np.arange(len(hashes), dtype=np.uint64)
    from_last = (np.uint64(1) << _PLACE_BITS) - np.uint64(1) - places
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | from_last
    smallest = sliding_window_view(ranked, min(stretch, len(ranked))).min(axis=1)
    return np.unique((np.uint64(1) << _PLACE_BITS) - np.uint64(1) - (smallest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1)))).astype(np.int64)


def _word_hashes(text: str) -> np.ndarray:
    return word_hashes(text.encode().lower().split())


def _runs(batch, texts, passage_words, run_words):
    ids, places, runs = [], [], []
    stretch = passage_words - run_words + 1
    # Longer texts are cut, with an overlap, where the places would no longer fit.
    part = 1 << int(_PLACE_BITS)
    for document, text in zip(batch.column("id").to_pylist(), texts):
        hashes = run_hashes(_word_hashes(text), run_words)
        found = [start + smallest_runs(hashes[start : start + part], stretch) for start in range(0, len(hashes), part - stretch)]
        chosen = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        # A document without runs keeps a row.
        ids.append(np.full(max(1, len(chosen)), document))
        places.append(first_place(text) + chosen if len(chosen) else [-1])
        runs.append(hashes[chosen].view(np.int64) if len(chosen) else [0])
    place = np.concatenate(places)
    return {"id": np.concatenate(ids), "place": place, "run": pa.array(np.concatenate(runs), pa.int64(), mask=place < 0)}


def _stretches(batch, texts, passage_words, run_words):
    """All stretches that hold one of the runs at ``places``."""
    ids, places, stretches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    before = np.arange(run_words - passage_words, 1)
    for document, text, runs in zip(batch.column("id").to_pylist(), texts, batch.column("places")):
        first = first_place(text)
        hashes = run_hashes(_word_hashes(text), passage_words)
        starts = np.unique(runs.values.to_numpy()[:, None] - first + before)
        starts = starts[(starts >= 0) & (starts < len(hashes))]
        ids.append(np.full(len(starts), document))
        places.append(first + starts)
        stretches.append(hashes[starts].view(np.int64))
    return {"id": np.concatenate(ids), "place": np.concatenate(places), "stretch": np.concatenate(stretches)}


def merged(starts: np.ndarray, length: int) -> list[dict]:
    """The spans that stretches of ``length`` cover, from their sorted starts."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return [
        {"start": a, "stop": b + length}
        for a, b in zip(starts[np.append(0, cuts + 1)].tolist(), starts[np.append(cuts, len(starts) - 1)].tolist())
    ]


def _join_up(batches, passage_words):
    for batch in batches:
        out = {name: [] for name in _FOUND.names}
        for document, found in zip(batch.column("id").to_pylist(), batch.column("found")):
            place, first_id, origin = (found.values.field(i).to_numpy() for i in range(3))
            order = np.argsort(place, kind="stable")
            place, first_id, origin = place[order], first_id[order], origin[order]
            shared = merged(place, passage_words)
            # One link stands for all stretches that follow one another here and in the first document.
            new = np.ones(len(place), bool)
            new[1:] = (np.diff(first_id) != 0) | (np.diff(place) != 1) | (np.diff(origin) != 1)
            new &= first_id != document
            starts = np.array([s["start"] for s in shared])
            span = starts[np.searchsorted(starts, place[new], "right") - 1]
            out["id"].append(document)
            out["shared"].append(shared)
            out["removed"].append(merged(place[first_id < document], passage_words))
            out["links"].append(
                [{"start": a, "first_id": b, "first_place": c} for a, b, c in zip(span.tolist(), first_id[new].tolist(), origin[new].tolist())]
            )
        yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in _FOUND], schema=_FOUND)


def _compared(docs: DataFrame, id_column: str, text_column: str, passage_words: int, run_words: int) -> tuple[DataFrame, DataFrame]:
    """Two tables: the number of compared ``runs`` of each document, and the passages of each document that has any."""
    tables = WorkingTables(docs.sparkSession, "passages", compression="zstd")
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # A near copy counts as the stretches that cover it from end to end.
    last = F.col("length") - passage_words
    offsets = F.array_union(F.sequence(F.lit(0).cast("long"), last, F.lit(passage_words).cast("long")), F.array(last))
    near = near_paragraphs(rows, min_words=passage_words).withColumn("offset", F.explode(offsets))
    near = near.select("id", (F.col("place") + F.col("offset")).alias("place"), "first_id", "first_place")
    lengths = {"passage_words": passage_words, "run_words": run_words}
    runs = tables.save(map_texts(rows, "text", partial(_runs, **lengths), _RUNS, "id long, place long, run long"), "runs")
    known = runs.where("run IS NOT NULL")
    shared = known.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    places = join_dealt(known, shared.select("run"), ["run"], "id").groupBy("id").agg(F.collect_set("place").alias("places"))
    around = map_texts(rows.join(places, "id"), "text", partial(_stretches, **lengths), _STRETCHES, "id long, place long, stretch long")
    around = tables.save(around, "stretches")
    counts = tables.save(runs.groupBy("id").agg(F.count("run").alias("runs")), "counts")
    tables.drop("runs")
    tables.release_shuffles()
    first = F.min(F.struct("id", "place")).alias("first")
    repeated = around.groupBy("stretch").agg(first, F.max("id").alias("last_id")).where("first.id < last_id")
    # Written, so that the join deals out both sides anew and a stretch that very many documents have can be split.
    repeated = tables.save(repeated.select("stretch", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place")), "repeated")
    tables.release_shuffles()
    copies = around.join(repeated, "stretch").drop("stretch").unionByName(near)
    found = copies.groupBy("id").agg(F.collect_set(F.struct("place", "first_id", "first_place")).alias("found"))
    found = tables.save(found.mapInArrow(partial(_join_up, passage_words=passage_words), _FOUND_DDL), "found")
    for name in ("stretches", "repeated"):
        tables.drop(name)
    return counts, found


def _clusters(found: DataFrame) -> DataFrame:
    """The smallest document id among the passages that hang together with one of a document's own, as ``(id, cluster_id)``."""
    node = F.xxhash64("id", "start").alias("node")
    spans = found.select("id", F.inline("shared"))
    links = found.select("id", F.inline("links")).select(node, "first_id", "first_place")
    origins = spans.select(F.col("id").alias("first_id"), "start", "stop", F.xxhash64("id", "start").alias("origin"))
    linked = join_dealt(links, origins, ["first_id"], "node").where("first_place >= start AND first_place < stop")
    reached = connected_components(found.sparkSession, linked.select("node", "origin"))
    placed = spans.select("id", node).join(reached, "node")
    smallest = placed.groupBy("component").agg(F.min("id").alias("cluster_id"))
    return join_dealt(placed, smallest, ["component"], "node").groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passage_words: int = 51, run_words: int = 20
) -> DataFrame:
    """One row per document with what it shares with others.

    ``n_runs`` compared runs, ``n_repeated`` words in passages that other
    documents have too, ``n_removed`` of these that stay in another document,
    ``repeated`` (whether there are any), and ``cluster_id``: the smallest
    document id among the passages that hang together with its own, or NULL.

    A passage is found if two documents share ``passage_words`` words or more
    in a row, or if it is a paragraph of as many words and a near copy of one in
    another document (:mod:`payables.llm.near_paragraphs`).  Words are split at ASCII white space and compared
    without regard to the case of A-Z.  NULL, empty and short texts have no
    passages.  Rows with equal ids count as one document; rows with a NULL id
    are left out.  Other columns are ignored.
    """
    counts, found = _compared(docs, id_column, text_column, passage_words, run_words)

    def words(spans: str):
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s.stop - s.start)

    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    parts = counts.select("id", "runs", zero.alias("shared"), zero.alias("removed"), none.alias("cluster_id"))
    parts = parts.unionByName(found.select("id", zero.alias("runs"), words("shared").alias("shared"), words("removed").alias("removed"), none.alias("cluster_id")))
    parts = parts.unionByName(_clusters(found).select("id", zero.alias("runs"), zero.alias("shared"), zero.alias("removed"), "cluster_id"))
    return parts.groupBy(F.col("id").alias(id_column)).agg(
        F.sum("runs").alias("n_runs"), F.sum("shared").alias("n_repeated"), F.sum("removed").alias("n_removed"),
        (F.sum("shared") > 0).alias("repeated"), F.min("cluster_id").alias("cluster_id"),
    )


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the sorted ``spans``, each with the white space after it."""
    data = text.encode()
    begins = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(data[at : begins[start]])
        at = begins[stop]
    return b"".join([*kept, data[at:]]).decode()


def _cut(batch, texts):
    cleaned, passages = [], []
    for text, given, removed in zip(texts, batch.column("text").is_valid().to_pylist(), batch.column("removed").to_pylist()):
        first = first_place(text)
        own = [(s["start"] - first, s["stop"] - first) for s in removed or () if s["start"] >> WORD_BITS == first >> WORD_BITS]
        cleaned.append(cut_words(text, own) if given else None)
        passages.append([{"start": a, "stop": b} for a, b in own])
    return {"id": batch.column("id"), "passages": passages, "text": cleaned}


def without_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passage_words: int = 51, run_words: int = 20
) -> DataFrame:
    """One row per row of ``docs``: its id, the ``passages`` that stay in another document, and the text without them.

    ``passages`` are spans of words (stop exclusive, sorted).  What counts as a
    passage is said at :func:`repeated_passages`.  Rows with a NULL id keep
    their text as it is, and a NULL text stays NULL.
    """
    _, found = _compared(docs, id_column, text_column, passage_words, run_words)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.join(found.where(F.size("removed") > 0).select("id", "removed"), "id", "left")
    schema = pa.schema([("id", pa.int64()), ("passages", _SPANS), ("text", pa.string())])
    cut = map_texts(rows, "text", _cut, schema, "id long, passages array<struct<start: long, stop: long>>, text string")
    return cut.withColumnsRenamed({"id": id_column, "text": text_column})
