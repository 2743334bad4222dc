"""A training corpus from raw documents: filtered, de-duplicated, masked and packed.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables; its result is written and read again for the next.

What a stage decides about a text holds for all rows with that text, whatever
their ids: NULL, repeated and unique ids are treated alike.  NULL and empty texts
are documents like any other, so one of them stays.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payables.functions.skew import without_keys
from payables.functions.storage import WorkingTables
from payables.llm.decontaminate import benchmark_matches
from payables.llm.pii import mask_personal_data
from payables.llm.queries import TOXIC_SCORE, held_out, pack_documents, table
from payables.llm.simhash import near_duplicates
from payables.llm.toxicity import drop_toxic, train_grammar


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    return drop_toxic(docs, train_grammar(docs, table(spark, sf_dir, "labels"), ~held_out()), TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, if any has an id."""
    tables = WorkingTables(spark, "near-duplicates")
    text = F.xxhash64("text")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", text))
    rows = keyed.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    groups = near_duplicates(keyed, id_column="_row").groupBy("_row").agg(F.min("component_id").alias("group"))
    rows = tables.save(rows.join(groups, "_row"), "rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.groupBy("group").agg(F.min(order).getField("_row").alias("first"))
    others = rows.join(first, F.col("_row") == F.col("first"), "left_anti")
    kept = without_keys(keyed, others, "_row")
    # Rows that are equal in id and text share a key, so the first of a group may still stand there more than once.
    repeated = tables.save(rows.where("copies > 1").select("_row"), "repeated")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(kept.columns)
        kept = without_keys(kept, repeated, "_row").unionByName(once)
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = benchmark_matches(keyed, table(spark, sf_dir, "benchmark"), id_column="_text").where("n_hit > 0")
    return without_keys(keyed, found, "_text").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    tables = WorkingTables(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
