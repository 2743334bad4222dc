"""Packing documents into training sequences by best fit, with conflicts.

A sequence never holds two documents of one source, nor two of one duplicate
cluster.  Open sequences are kept in order of the room that they have left.  A
document starts at the tightest one that it fits into and goes on to the next
until the sources and clusters already there, kept as bitmaps, allow it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents packed together.  They are dealt out by a hash first, so that each group has the corpus's mix of sources.
GROUP = 4096

_SCHEMA = pa.schema([(name, pa.int64()) for name in ("sequence", "position", "id", "piece", "start", "size")])
_DDL = "sequence long, position long, id long, piece long, start long, size long"


def best_fit(sizes: list[int], conflicts: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and position in it for each item, the largest placed first.

    ``conflicts`` are bitmaps; items with a common bit never share a bin.
    """
    room: list[tuple[int, int]] = []  # of bins with room left, as (room, bin)
    held: list[int] = []
    filled: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[item], 0))
        while at < len(room) and held[room[at][1]] & conflicts[item]:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
            filled.append(0)
        held[chosen] |= conflicts[item]
        placed[item] = (chosen, filled[chosen])
        filled[chosen] += 1
        if left > sizes[item]:
            insort(room, (left - sizes[item], chosen))
    return placed


def bitmaps(sources: list, clusters: list) -> list[int]:
    """A bit for each source and each cluster that occurs more than once; NULL conflicts with nothing."""
    out = [0] * len(sources)
    bit = 1
    for values in (sources, clusters):
        rows: dict = {}
        for i, value in enumerate(values):
            if value is not None:
                rows.setdefault(value, []).append(i)
        for shared in rows.values():
            if len(shared) > 1:
                for i in shared:
                    out[i] |= bit
                bit <<= 1
    return out


def _pack(batches, capacity, group):
    first = TaskContext.get().partitionId() << 40
    waiting: list[dict] = []

    def packed(rows):
        nonlocal first
        tails = [r["size"] % capacity for r in rows]
        open_rows = [i for i, tail in enumerate(tails) if tail]
        conflicts = bitmaps([rows[i]["source"] for i in open_rows], [rows[i]["cluster"] for i in open_rows])
        out = []
        for i, (chosen, position) in zip(open_rows, best_fit([tails[i] for i in open_rows], conflicts, capacity)):
            whole = rows[i]["size"] - tails[i]
            out.append((first + chosen, position, rows[i]["id"], whole // capacity, whole, tails[i]))
        first = max((r[0] + 1 for r in out), default=first)
        for row in rows:
            for piece in range(row["size"] // capacity):
                out.append((first, 0, row["id"], piece, piece * capacity, capacity))
                first += 1
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema=_SCHEMA)

    for batch in batches:
        waiting += batch.to_pylist()
        while len(waiting) >= group:
            yield packed(waiting[:group])
            waiting = waiting[group:]
    if waiting:
        yield packed(waiting)


def pack_sequences(
    docs: DataFrame, size: Column, source: Column, cluster: Column, capacity: int, id_column: str = "doc_id", group: int = GROUP
) -> DataFrame:
    """Place every document in sequences of ``capacity``.

    ``size`` is a document's length in the unit of ``capacity`` (tokens of any
    kind, its end mark included).  The result has a row per piece: ``sequence``,
    ``position`` in it, the document's id, ``piece`` and ``start`` within the
    document, and ``size``.  Documents longer than a sequence fill whole ones
    first, and their rest is packed with the others.

    A NULL size, or one below one, counts as one: the end mark alone.  NULL
    sources and clusters conflict with nothing.  Repeated rows are placed each
    on its own, and rows with a NULL id as well.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    )
    # Sorted as well: a task reads what it is dealt in the order of the table, which may be stored by source.
    mixed = F.xxhash64(*rows.columns)
    rows = rows.repartition(mixed).sortWithinPartitions(mixed)
    return rows.mapInArrow(partial(_pack, capacity=capacity, group=group), _DDL).withColumnRenamed("id", id_column)
