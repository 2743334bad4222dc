"""Removing every string of ``min_bytes`` bytes that an earlier document has too.

A sorted array of all suffixes would take many times the room of the text, so
only sampled suffixes are shuffled, and what holds for the others is induced
from them.  The sample is chosen by content: of the short grams in each string
of ``min_bytes`` bytes, the one with the smallest hash is its anchor.  Strings
next to each other mostly share their anchor, and equal strings have equal
anchors wherever they stand.

First, anchors that only one document has are dropped, and with them nearly all
of the text.  Around the others, the stretch of strings that share an anchor is
compared as a whole: equal stretches are settled at once, however many documents
have them.  Only where an anchor stands in different stretches, as at the ends of
a shared passage, are the strings inside compared one by one.

What shuffles and working tables take of the disk is kept near the size of the
text: stretches are looked for in one part of the documents after the other, and
compared for one part of the anchors after the other.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.functions.skew import LISTED_KEYS, join_dealt
from payables.functions.storage import WorkingTables
from payables.llm.texts import map_texts

#: Bytes of an anchor.
ANCHOR_BYTES = 16
#: Bytes of text that are hashed at once.  A stretch cut here is still found, string by string.
BLOCK_BYTES = 1 << 18
#: Different stretches of one anchor up to which a single task compares them; beyond, their strings are shuffled.
LISTED_STRETCHES = 4096
#: Parts of the documents, and of the anchors, that are worked on one after the other.
PARTS = 4
#: Low bits of a hash that make room for its place in a block.
_PLACE = np.uint64((1 << 22) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_ANCHORS = pa.schema([("id", pa.int64()), ("anchor", pa.int64())])
_STRETCHES = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("at", pa.int64()), ("stretch", pa.binary()), ("part", pa.int32())])
_PARTS = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("first_id", pa.int64()), ("spans", _SPANS)])
_KEPT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", _SPANS), ("kept", pa.binary())])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each place on."""
    hashes, width, factor = _mixed(np.arange(1, 257, dtype=np.uint64) * _MIX)[data], 1, int(_MIX)
    while width < size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    return _mixed(hashes)


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each place on."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if size > width else values


def stretches(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Where strings that share an anchor stand next to each other.

    Returns, in order, the number of the text, the first string's place in it,
    the count of strings, the place of the anchor after the first string's, and
    the anchor's hash.  Each string of ``min_bytes`` bytes of a text is in one
    stretch.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    # Whether a string begins at a place, with one more place at either end.
    inside = np.zeros(len(data) + 2, bool)
    for end, text in zip(ends.tolist(), texts):
        inside[end - len(text) + 1 : max(end - min_bytes + 2, end - len(text) + 1)] = True
    found = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)]]
    for begin in range(0, len(data) - min_bytes + 1, BLOCK_BYTES):
        hashes = _gram_hashes(data[begin : begin + BLOCK_BYTES + min_bytes - 1], ANCHOR_BYTES)
        ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchors = _smallest(ranked, min_bytes - ANCHOR_BYTES + 1)
        here = inside[begin : begin + len(anchors) + 2]
        other = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=other[1:-1])
        first = np.flatnonzero(here[1:-1] & (other[:-1] | ~here[:-2]))
        last = np.flatnonzero(here[1:-1] & (other[1:] | ~here[2:]))
        anchor = (anchors[first] & _PLACE).astype(np.int64)
        text = np.searchsorted(ends, first + begin, "right")
        found.append([text, first + begin - np.append(0, ends)[text], last - first + 1, anchor - first, hashes[anchor]])
    return tuple(map(np.concatenate, zip(*found)))


def _anchors(batch, texts, min_bytes):
    text, *_, anchors = stretches([t.encode() for t in texts], min_bytes)
    return {"id": batch.column("id").to_numpy()[text], "anchor": anchors.view(np.int64)}


def _stretches(batch, texts, min_bytes):
    """The stretches around the anchors listed with each text; those of one anchor are in one part."""
    texts = [t.encode() for t in texts]
    text, *_, anchor = found = stretches(texts, min_bytes)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    listed = zip(bounds, bounds[1:], batch.column("anchors"))
    shared = np.concatenate([np.zeros(0, bool)] + [np.isin(anchor[a:b].view(np.int64), row.values.to_numpy()) for a, b, row in listed])
    text, start, count, at, _ = (values[shared] for values in found)
    cut = [texts[i][a : a + n + min_bytes - 1] for i, a, n in zip(text.tolist(), start.tolist(), count.tolist())]
    ids, keys = (batch.column(name).to_numpy()[text] for name in ("id", "text_key"))
    return {"id": ids, "text_key": keys, "start": start, "at": at, "stretch": cut, "part": (anchor[shared] % np.uint64(PARTS)).astype(np.int32)}


def _compare(batches, min_bytes):
    """Compare the strings in the different stretches of each anchor with those that begin in an earlier document."""
    for batch in batches:
        out = {name: [] for name in _PARTS.names}
        for anchor, group in zip(batch.column("anchor").to_pylist(), batch.column("stretches")):
            seen: dict[bytes, int] = {}
            for first, key, text in sorted(zip(*(group.values.field(name).to_pylist() for name in ("first_id", "key", "stretch")))):
                spans = []
                for start in range(len(text) - min_bytes + 1):
                    if seen.setdefault(text[start : start + min_bytes], first) < first:
                        if spans and spans[-1]["stop"] == start + min_bytes - 1:
                            spans[-1]["stop"] += 1
                        else:
                            spans.append({"start": start, "stop": start + min_bytes})
                if spans:
                    out["anchor"].append(anchor)
                    out["key"].append(key)
                    out["first_id"].append(first)
                    out["spans"].append(spans)
        yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in _PARTS], schema=_PARTS)


def _cut(batch, texts):
    removed, kept, sizes = [], [], []
    for text, found in zip(texts, batch.column("found")):
        data = text.encode()
        sizes.append(len(data))
        if not found.is_valid:
            removed.append([])
            kept.append(data)
            continue
        start, stop = (found.values.field(i).to_numpy() for i in range(2))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(stop[order])
        new = np.flatnonzero(start[1:] > reach[:-1]) + 1
        start, stop = start[np.append(0, new)].tolist(), reach[np.append(new, len(reach)) - 1].tolist()
        removed.append([{"start": a, "stop": b} for a, b in zip(start, stop)])
        kept.append(b"".join(data[a:b] for a, b in zip([0, *stop], [*start, len(data)])))
    return {"id": batch.column("id"), "n_bytes": sizes, "removed": removed, "kept": kept}


def _keys() -> list[Column]:
    """Hashes of a stretch's anchor and of the stretch, which stand for it together; cheaper to work out than to store."""
    anchor = F.substring("stretch", F.col("at").cast("int") + 1, F.lit(ANCHOR_BYTES))
    return [F.xxhash64(anchor).alias("anchor"), F.xxhash64("stretch").alias("key")]


def _earlier_strings(different: DataFrame, min_bytes: int, listed: int, tables: WorkingTables) -> DataFrame:
    """``(anchor, key, first_id, spans)``: what stretches share with other stretches of their anchor that begin in an earlier document."""
    crowded = different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > listed).select("anchor")
    crowded = tables.save(crowded, "crowded")
    if crowded.count() <= LISTED_KEYS:
        crowded = F.broadcast(crowded)
    few = different.join(crowded, "anchor", "left_anti").groupBy("anchor")
    few = few.agg(F.collect_list(F.struct("key", "first_id", "stretch")).alias("stretches")).where(F.size("stretches") > 1)
    compared = few.mapInArrow(partial(_compare, min_bytes=min_bytes), "anchor long, key long, first_id long, spans array<struct<start: long, stop: long>>")
    places = F.explode(F.sequence(F.lit(0), F.octet_length("stretch") - min_bytes)).alias("place")
    many = different.join(crowded, "anchor", "left_semi").select("anchor", "key", "first_id", "stretch", places)
    string = F.substring("stretch", F.col("place") + 1, F.lit(min_bytes))
    strings = many.select("anchor", "key", "first_id", "place", F.xxhash64(string).alias("string"))
    known = strings.groupBy("anchor", "string").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high").drop("high")
    later = join_dealt(strings, known, ["anchor", "string"], "key").where("low < first_id")
    span = F.struct(F.col("place").cast("long").alias("start"), (F.col("place") + min_bytes).cast("long").alias("stop"))
    return compared.unionByName(later.groupBy("anchor", "key", "first_id").agg(F.collect_list(span).alias("spans")))


def _shared_stretches(usable: DataFrame, min_bytes: int, tables: WorkingTables) -> DataFrame:
    """The stretches around anchors that several documents have, with the ``part`` of the anchor."""

    def anchors(texts: DataFrame) -> DataFrame:
        return map_texts(texts, "text", partial(_anchors, min_bytes=min_bytes), _ANCHORS, "id long, anchor long")

    shared = anchors(usable).groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    shared = tables.save(shared, "anchors")
    tables.release_shuffles()
    ddl = "id long, text_key long, start long, at long, stretch binary, part int"
    found = []
    for part in range(PARTS):
        own = usable.where(F.pmod(F.xxhash64("id"), F.lit(PARTS)) == part)
        listed = anchors(own).join(shared.hint("shuffle_hash"), "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
        around = map_texts(own.join(listed.hint("shuffle_hash"), "id"), "text", partial(_stretches, min_bytes=min_bytes), _STRETCHES, ddl)
        found.append(tables.save(around, f"stretches-{part}", partition_by="part"))
        tables.release_shuffles()
    tables.drop("anchors")
    return reduce(DataFrame.unionByName, found)


def _later_spans(found: DataFrame, part: int, min_bytes: int, tables: WorkingTables) -> DataFrame:
    """``(id, text_key, spans)``: what the stretches of one part share with those of earlier documents."""
    found = found.where(F.col("part") == part)
    different = found.groupBy("stretch", "at").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    different = tables.save(different, "different").select("*", *_keys())
    tables.release_shuffles()
    later = different.where("first_id < last_id").select("anchor", "key", "first_id", F.lit(None).cast("array<struct<start: long, stop: long>>").alias("spans"))
    settled = tables.save(later.unionByName(_earlier_strings(different.drop("last_id"), min_bytes, LISTED_STRETCHES, tables)), "settled")
    tables.drop("different")
    tables.release_shuffles()
    placed = found.select("id", "text_key", "start", F.octet_length("stretch").alias("size"), *_keys()).join(settled.hint("shuffle_hash"), ["anchor", "key"])
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("stop")))
    parts = F.transform("spans", lambda s: F.struct((F.col("start") + s.start).alias("start"), (F.col("start") + s.stop).alias("stop")))
    spans = placed.select("id", "text_key", F.when(F.col("id") > F.col("first_id"), whole).otherwise(parts).alias("spans")).where("spans IS NOT NULL")
    spans = tables.save(spans, f"later-{part}")
    tables.drop("settled")
    tables.release_shuffles()
    return spans


def without_shared_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_bytes: int = 50) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, the ``removed`` spans of bytes, and the bytes ``kept``.

    A byte is removed if it lies in a string of ``min_bytes`` bytes of its UTF-8
    text that also stands in a document with a smaller id.  All strings are
    judged on the text as given.  Spans are sorted, apart from each other, and
    end before ``stop``.  A cut may fall inside a character, so ``kept`` is binary.

    NULL texts count as empty; texts shorter than ``min_bytes`` stay whole.
    Rows with a NULL id stay whole and remove nothing; rows of one id never
    remove anything from each other.  Other columns are ignored.
    """
    if min_bytes < 2 * ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be {2 * ANCHOR_BYTES} or more")
    tables = WorkingTables(docs.sparkSession, "substrings", compression="zstd")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    found = _shared_stretches(rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= min_bytes)), min_bytes, tables)
    spans = reduce(DataFrame.unionByName, [_later_spans(found, part, min_bytes, tables) for part in range(PARTS)])
    for part in range(PARTS):
        tables.drop(f"stretches-{part}")
    gone = tables.save(spans.groupBy("id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("found")), "spans")
    for part in range(PARTS):
        tables.drop(f"later-{part}")
    tables.release_shuffles()
    ddl = "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return map_texts(rows.join(gone, ["id", "text_key"], "left"), "text", _cut, _KEPT, ddl).withColumnRenamed("id", id_column)
