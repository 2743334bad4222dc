"""Group supplier records that belong together (connected components).

Suppliers are linked when they share an entity id or an identical
normalised display name.  Each entity or name links its suppliers to the
smallest of them, which gives the same groups as linking them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.components import connected_components
from payables.functions.text import normalised_name
from payables.operators.context import supplier_names
from payables.sources.tables import Tables


def supplier_links(t: Tables) -> DataFrame:
    """One row per (supplier, link node); a node is an entity id or a normalised name."""
    by_entity = t.suppliers.where(F.col("entity_id").isNotNull()).select(
        "supplier_id", F.concat(F.lit("e:"), F.col("entity_id").cast("string")).alias("node")
    )
    names = supplier_names(t).select("supplier_id", normalised_name(F.col("supplier_name")).alias("name"))
    by_name = names.where(F.col("name").isNotNull() & (F.col("name") != "")).select(
        "supplier_id", F.concat(F.lit("n:"), F.col("name")).alias("node")
    )
    return by_entity.unionByName(by_name).distinct()


def supplier_entity_groups(t: Tables) -> DataFrame:
    """Suppliers in groups of two or more, with the group's smallest supplier id and size."""
    links = supplier_links(t)
    smallest = links.groupBy("node").agg(F.min("supplier_id").alias("smallest"))
    pairs = links.join(smallest, "node").select("supplier_id", "smallest")
    groups = connected_components(t.suppliers.sparkSession, pairs)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("supplier_id"), F.col("component").alias("group_id"), "group_size"
    )
