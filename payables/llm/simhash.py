"""Near-duplicate documents by SimHash, with candidates pruned by pigeonring chains.

A 64-bit fingerprint is cut into ``2 * max_bits + 1`` segments laid out in a
ring.  If two fingerprints differ in at most ``max_bits`` bits, then from some
segment on, the differences summed over the next 1, 2, 3... segments all stay
within their proportional share of ``max_bits``.  The first segments of such a
chain have a share below one bit and must be equal, so they make an equality
join key about twice as selective as a single segment; the rest of the chain
prunes candidates before the full Hamming check.

Equal fingerprints are one node, however many documents have them.  Where very
many different fingerprints share a join key, they are not compared in pairs:
two fingerprints within two bits of each other have a neighbour in common that
is at most one bit from both, so linking each to its one-bit neighbours joins
exactly the same documents with a fixed number of rows for each.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.functions.components import connected_components
from payables.functions.skew import join_dealt
from payables.functions.storage import WorkingTables
from payables.llm.texts import map_texts

BITS = 64
#: Different fingerprints with one join key up to which they are compared in pairs.
PAIRED_GROUP = 32

_SCHEMA = pa.schema([("id", pa.int64()), ("fingerprint", pa.int64())])


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of one text: a bit is set if more than half of the shingles' XXH64 hashes have it."""
    # Bytes lower-case A-Z alone and split at ASCII white space alone.
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def _fingerprints(batch, texts, shingle_words):
    found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
    return {"id": batch.column("id"), "fingerprint": found.view(np.int64)}


def segments(max_bits: int) -> list[tuple[int, int]]:
    """Start and width of each segment of the ring, from the lowest bit."""
    count = 2 * max_bits + 1
    bounds = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def budgets(max_bits: int) -> list[int]:
    """Most differing bits that a chain of 1, 2, 3... segments may have."""
    count = 2 * max_bits + 1
    return [length * max_bits // count for length in range(1, count + 1)]


def _ring_masks(max_bits: int, start: int) -> list[int]:
    """Signed 64-bit masks of the chain's first 1, 2, 3... segments from ``start``."""
    ring, mask, masks = segments(max_bits), 0, []
    for i in range(len(ring)):
        low, width = ring[(start + i) % len(ring)]
        mask |= ((1 << width) - 1) << low
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _keys(max_bits: int) -> Column:
    """One (start, key) per segment: the bits of the leading segments that must be equal."""
    exact = budgets(max_bits).count(0)
    return F.array(
        *(
            F.struct(
                F.lit(start).alias("start"),
                F.col("fingerprint").bitwiseAND(F.lit(_ring_masks(max_bits, start)[exact - 1])).alias("key"),
            )
            for start in range(2 * max_bits + 1)
        )
    )


def _in_budget(max_bits: int) -> Column:
    """Whether the chain from the pair's ``start`` stays within its budgets; the last one is the full distance."""
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for start in range(2 * max_bits + 1):
        within = F.col("start") == start
        for mask, most in zip(_ring_masks(max_bits, start), budgets(max_bits)):
            if most:
                within &= F.bit_count(differing.bitwiseAND(F.lit(mask))) <= most
        chains |= within
    return chains


def fingerprint_links(distinct: DataFrame, max_bits: int, paired_group: int = PAIRED_GROUP) -> DataFrame:
    """Links ``(a, b)`` that join all of the different fingerprints within ``max_bits`` (1 or 2) of each other.

    Groups of up to ``paired_group`` fingerprints with one join key give each
    close pair; larger ones give links through shared one-bit neighbours.
    Either way the connected components are those of all close pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keyed = distinct.select("fingerprint", F.inline(_keys(max_bits)))
    groups = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    # The further key column keeps the join from reusing the grouping's layout, so that a hot key can be split.
    side = F.col("fingerprint").bitwiseAND(F.lit(1)).alias("side")
    shared = keyed.withColumn("side", side).join(
        groups.withColumn("side", F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long")))), ["start", "key", "side"]
    )
    small = shared.where(F.col("n") <= paired_group).groupBy("start", "key").agg(F.sort_array(F.collect_list("fingerprint")).alias("all"))
    pairs = small.select("start", "all", F.posexplode("all").alias("at", "a")).select(
        "start", "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")
    )
    close = pairs.where(_in_budget(max_bits)).select("a", "b")
    flips = [F.lit(0)] + [F.lit(-(1 << 63) if bit == 63 else 1 << bit) for bit in range(BITS)]
    crowded = shared.where(F.col("n") > paired_group).select("fingerprint").distinct()
    if max_bits == 1:
        # One bit apart: the pair agrees once that bit is cleared.
        common = F.transform(F.array(*flips[1:]), lambda flip: F.struct(flip.alias("flip"), F.col("fingerprint").bitwiseAND(F.bitwise_not(flip)).alias("near")))
    else:
        common = F.transform(F.array(*flips), lambda flip: F.struct(F.lit(0).alias("flip"), F.col("fingerprint").bitwiseXOR(flip).alias("near")))
    near = crowded.select("fingerprint", F.inline(common)).groupBy("flip", "near")
    through = near.agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    stars = through.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")
    return close.unionByName(stars)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row ``(id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the
    smallest id that can be reached over links of at most ``max_bits``
    differing bits, the row's own id included.

    NULL and empty texts, and texts of white space, have fingerprint zero and
    are linked like any other.  Texts shorter than a shingle are one shingle.
    Repeated rows are repeated in the result; rows with a NULL id keep a NULL
    component.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    tables = WorkingTables(spark, "simhash")
    marked = tables.save(
        map_texts(rows, "text", partial(_fingerprints, shingle_words=shingle_words), _SCHEMA, "id long, fingerprint long"),
        "fingerprints",
    )
    distinct = tables.save(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    reached = connected_components(spark, fingerprint_links(distinct, max_bits)).select(
        F.col("node").alias("fingerprint"), "component"
    )
    placed = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = join_dealt(placed, smallest, ["component"], "fingerprint").select("fingerprint", "component_id")
    return marked.join(moved, "fingerprint", "left").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
