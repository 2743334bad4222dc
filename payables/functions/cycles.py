"""Strongly connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables


def strongly_connected(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that lies on a circle of two or more nodes.

    ``links`` has two columns, from and to; repeats, links of a node to itself
    and rows with a NULL end are ignored.  ``component`` is the smallest node
    of the group.

    Each round drops nodes without a link in or out, which are on no circle,
    colours each node with the smallest node that reaches it, and takes as a
    group the nodes of a colour that reach back to the node that gave it.  Other
    colours' links are dropped, and what is left goes into the next round.
    Every step is a join written to the shared folder.
    """
    tables = WorkingTables(links.sparkSession, "cycles")
    start, end = links.columns
    edges = links.select(F.col(start).alias("u"), F.col(end).alias("v")).where("u IS NOT NULL AND v IS NOT NULL AND u != v").distinct()
    edges = _trimmed(tables.save(edges, "links"), tables)
    groups = []
    while not edges.isEmpty():
        colours = _spread(edges, edges.select(F.col("u").alias("node")).distinct().withColumn("colour", F.col("node")), tables)
        of_start = colours.select(F.col("node").alias("u"), F.col("colour").alias("u_colour"))
        of_end = colours.select(F.col("node").alias("v"), F.col("colour").alias("v_colour"))
        inner = tables.save(edges.join(of_start, "u").join(of_end, "v").where("u_colour = v_colour").select("u", "v", "u_colour"), "inner")
        # Backwards from the node that gave the colour.
        back = inner.select(F.col("v").alias("u"), F.col("u").alias("v"))
        roots = inner.where("v = u_colour").select(F.col("v").alias("node"), F.col("v").alias("colour")).distinct()
        found = _spread(back, roots, tables)
        groups.append(found.select("node", F.col("colour").alias("component")))
        taken = found.select("node")
        left = inner.select("u", "v").join(taken.withColumnRenamed("node", "u"), "u", "left_anti").join(taken.withColumnRenamed("node", "v"), "v", "left_anti")
        edges = _trimmed(tables.save(left.select("u", "v"), "left"), tables)
    if not groups:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    out = groups[0]
    for group in groups[1:]:
        out = out.unionByName(group)
    return out


def _trimmed(edges: DataFrame, tables: WorkingTables) -> DataFrame:
    """Links whose start has a link in and whose end has a link out, until all have."""
    count = edges.count()
    while count:
        kept = edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi")
        kept = tables.save(kept.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi").select("u", "v"), "trimmed")
        before, count = count, kept.count()
        if count == before:
            break
        edges = kept
    return edges if count else edges.limit(0)


def _spread(edges: DataFrame, colours: DataFrame, tables: WorkingTables) -> DataFrame:
    """Hand the smallest colour on along the links until nothing changes."""
    colours = tables.save(colours, "colours")
    while True:
        handed = edges.join(colours.withColumnRenamed("node", "u"), "u").select(F.col("v").alias("node"), "colour")
        spread = colours.unionByName(handed).groupBy("node").agg(F.min("colour").alias("colour"))
        spread = tables.save(spread, "colours")
        changed = spread.join(colours.withColumnRenamed("colour", "old"), "node", "left").where("old IS NULL OR old != colour")
        if changed.isEmpty():
            return spread
        colours = spread
