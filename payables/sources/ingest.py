"""Ingestion checks: validate raw tables, clean them and quarantine orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payables.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    Tables,
    clean,
    key_column,
    load_tables,
    read_raw,
    table_path,
)


def _empty_string_cells(name: str) -> F.Column:
    cells = [
        F.when(F.col(f.name) == "", F.lit(1)).otherwise(F.lit(0))
        for f in SCHEMAS[name].fields
        if isinstance(f.dataType, T.StringType)
    ]
    return reduce(lambda a, b: a + b, cells) if cells else F.lit(0)


def table_profile(name: str, raw: DataFrame) -> DataFrame:
    """One row of counts for a raw table (see ``validate_sources``).

    Rows are first collapsed to distinct rows with their number of copies
    (a map-side combined aggregate), and every count is derived from that.
    """
    key = key_column(name)
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = distinct.withColumn("_empty", _empty_string_cells(name))
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    conflicts = per_key.where(F.col(key).isNotNull() & (F.col("_versions") > 1)).agg(
        F.count(F.lit(1)).alias("conflicting_keys")
    )
    counts = distinct.agg(
        F.sum("_copies").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.col("_empty") * F.col("_copies")), F.lit(0)).alias("empty_strings"),
    )
    both = counts.withColumn("_one", F.lit(1)).join(F.broadcast(conflicts.withColumn("_one", F.lit(1))), "_one")
    return both.select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce("rows_read", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("null_keys").cast("bigint"),
        F.col("conflicting_keys").cast("bigint"),
        F.col("empty_strings").cast("bigint"),
    )


def validate_sources(spark: SparkSession, location: str) -> DataFrame:
    """Counts per source table; raises ``SchemaMismatch`` if any schema differs.

    Columns: table_name, rows_read, distinct_rows, repeated_rows, null_keys,
    conflicting_keys (first-column values carried by two or more distinct
    rows) and empty_strings (text cells equal to ``''`` before cleaning).
    """
    profiles = [table_profile(name, read_raw(spark, location, name, validate=True)) for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, profiles)


def write_clean_tables(spark: SparkSession, location: str, output: str) -> Tables:
    """Write the twelve cleaned tables (text normalised, repeats merged) under ``output``.

    Cleaning merges exact repeats of every table, not only those whose key
    may repeat.  Returns the bundle read back from ``output``.
    """
    for name in TABLE_NAMES:
        cleaned = clean(name, read_raw(spark, location, name, validate=True)).distinct()
        cleaned.write.mode("overwrite").parquet(table_path(output, name))
    return load_tables(spark, output)


# (table, column, parent table, parent key, reason): references checked for orphans.
REFERENCES = [
    ("installments", "charge_id", "charges", "charge_id", "missing_charge"),
    ("payment_lines", "payment_id", "payments", "payment_id", "missing_payment"),
    ("payment_lines", "installment_id", "installments", "installment_id", "missing_installment"),
    ("charges", "supplier_id", "suppliers", "supplier_id", "missing_supplier"),
    ("charges", "doc_type_id", "doc_types", "doc_type_id", "missing_doc_type"),
    ("charges", "company_id", "companies", "company_id", "missing_company"),
    ("charges", "journal_id", "journals", "journal_id", "missing_journal"),
    ("payments", "supplier_id", "suppliers", "supplier_id", "missing_supplier"),
    ("payments", "doc_type_id", "doc_types", "doc_type_id", "missing_doc_type"),
    ("payments", "company_id", "companies", "company_id", "missing_company"),
    ("payments", "journal_id", "journals", "journal_id", "missing_journal"),
    ("suppliers", "entity_id", "entities", "entity_id", "missing_entity"),
]


def orphan_rows(t: Tables) -> DataFrame:
    """(table_name, row_id, reason) for every row naming a parent that does not exist.

    NULL references are not orphans.  Parents that are fixed-size reference
    tables are broadcast.  The others are dealt over a given number of
    partitions: ids take so little room on disk that Spark would otherwise
    merge many millions of them into one task.  An outer join keeps that
    number; an anti-join would be moved before the rows are dealt.
    """
    frames = t.as_dict()
    partitions = int(t.charges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = []
    for table, column, parent, parent_key, reason in REFERENCES:
        child = frames[table].where(F.col(column).isNotNull())
        child = child.select(F.col(key_column(table)).alias("row_id"), column)
        keys = frames[parent].select(F.col(parent_key).alias(column), F.lit(True).alias("exists"))
        if parent in ("doc_types", "companies"):
            keys = F.broadcast(keys)
        else:
            child = child.repartition(partitions, column)
        missing = child.join(keys, column, "left").where(F.col("exists").isNull())
        parts.append(missing.select(F.lit(table).alias("table_name"), "row_id", F.lit(reason).alias("reason")))
    return reduce(DataFrame.unionByName, parts).distinct()


def quarantine(t: Tables, orphans: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split each table into rows to keep and the orphan rows set aside.

    Returns the orphan list and, per table, the rows without any orphan
    reason (tables without references are returned unchanged).
    """
    orphans = orphan_rows(t) if orphans is None else orphans
    kept = {}
    for name, df in t.as_dict().items():
        bad = orphans.where(F.col("table_name") == name).select(F.col("row_id").alias(key_column(name))).distinct()
        kept[name] = df.join(bad, key_column(name), "left_anti") if any(r[0] == name for r in REFERENCES) else df
    return orphans, kept


def write_quarantine(t: Tables, output: str) -> DataFrame:
    """Write the orphan list to ``output/quarantine`` and the kept rows as clean tables.

    The orphan list is written first and read back, so the kept tables are
    filtered against the stored list rather than recomputing it.
    """
    spark = t.charges.sparkSession
    orphan_rows(t).write.mode("overwrite").parquet(f"{output.rstrip('/')}/quarantine")
    stored = spark.read.parquet(f"{output.rstrip('/')}/quarantine")
    _, kept = quarantine(t, stored)
    for name, df in kept.items():
        df.write.mode("overwrite").parquet(table_path(f"{output.rstrip('/')}/clean", name))
    return stored
