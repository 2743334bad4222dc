"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables

#: Parts into which the links of one node are dealt when its minimum is joined back.
NODE_PARTS = 8


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has a link to another.

    ``links`` has two columns of one orderable type, in either direction and
    with repeats; rows with a NULL end or equal ends are ignored.
    ``component`` is the smallest node that can be reached.

    Large-star and small-star steps alternate: the first ties the larger
    neighbours of each node to its smallest neighbour, the second does the
    same with the smaller ones.  Long chains shrink by a factor in each round,
    so the rounds grow with the logarithm of the longest chain, and they go on
    until nothing changes.  Each round is written to the shared folder.
    """
    tables = WorkingTables(spark, "components")
    first, second = links.columns
    edges = (
        links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    edges = tables.save(edges, "links")
    held, turn = "links", 0
    while not _settled(edges):
        turn += 1
        edges = tables.save(_small_star(_large_star(edges)), f"round-{turn}")
        tables.drop(held)
        held = f"round-{turn}"
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one link and points to a node that has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    per_node = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return per_node.where((F.col("out") + F.col("into")) > 1).isEmpty()


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Add to each row the smallest ``v`` of its ``u``.

    The join key has a part number besides the node, so the links of a node
    that most others point to are spread before they are joined.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(NODE_PARTS - 1))).alias("part")
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", "m", parts)
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(NODE_PARTS)).cast("int"))
    return dealt.join(smallest, ["u", "part"]).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    tied = _with_minimum(both).where("v > u")
    return tied.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    tied = _with_minimum(edges)
    lower = tied.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = tied.select("u", F.col("m").alias("v"))
    return lower.unionByName(own).distinct()
