"""Streaming aggregates over the payables tables.

Each job reads its source tables as file streams in file order, keeps its
state in checkpoints under one job folder, and runs until the available
input is consumed (``availableNow``); run again, it resumes from its
checkpoints.

Headers and details that wait for each other, and the totals of what matched,
are kept as tables with one folder per micro-batch.  A batch that runs again
after a stop replaces its own folders, so nothing is lost or counted twice, and
what is kept may be far larger than memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payables.functions.money import AMOUNT, converted, gate, local_factor, nz
from payables.functions.storage import exists, is_folder
from payables.sources.tables import SCHEMAS, table_path

#: Bytes of the files that a micro-batch reads of a table.  Each batch looks at all that came before, so small ones cost the most.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table read as a file stream, :data:`BATCH_BYTES` per micro-batch, oldest files first.

    A table stored as a folder of files is streamed from that folder; a
    table stored as one file is streamed from its parent folder, filtered
    to that file name.
    """
    path = table_path(location, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if not is_folder(spark, path):
        path, _, file = path.rpartition("/")
        reader = reader.option("pathGlobFilter", file)
    return (
        reader.parquet(path)
        .select(
            *[
                F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in SCHEMAS[name].fields
            ]
        )
    )


def _start_matches(
    headers: DataFrame, details: DataFrame, key: str, detail_id: str, summarise: Callable[[DataFrame], DataFrame], root: str, name: str
) -> Callable[[], DataFrame]:
    """Start to match two streams; the returned function waits until the input is consumed.

    It returns ``summarise`` of the matches of each micro-batch.  Each detail row
    meets its header as soon as both have arrived, in either order and however
    long it takes.  Details that arrive again are dropped by ``detail_id``.
    """
    folder = os.path.join(root, name)
    arriving = headers.select(F.struct("*").alias("header")).unionByName(details.select(F.struct("*").alias("detail")), allowMissingColumns=True)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession

        def save(rows: DataFrame, table: str) -> DataFrame:
            path = f"{folder}/{table}/batch={epoch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        def earlier(rows: DataFrame, table: str) -> DataFrame:
            return spark.read.schema(rows.schema).parquet(*[f"{folder}/{table}/batch={n}" for n in range(epoch_id)])

        # Headers and details are taken from one reading of the files.
        batch.persist()
        new_headers = save(batch.where("header IS NOT NULL").select("header.*"), "headers")
        new_details = batch.where("detail IS NOT NULL").select("detail.*").dropDuplicates([detail_id])
        if epoch_id:
            old_details = earlier(new_details, "details")
            seen = old_details.select(F.col(detail_id).alias("_seen"))
            new_details = save(new_details.join(seen, F.col(detail_id).eqNullSafe(F.col("_seen")), "left_anti"), "details")
            all_headers = new_headers.unionByName(earlier(new_headers, "headers"))
            matches = new_details.join(all_headers, key).unionByName(old_details.join(new_headers, key))
        else:
            new_details = save(new_details, "details")
            matches = new_details.join(new_headers, key)
        batch.unpersist()
        save(summarise(matches), "changes")

    query = (
        arriving.writeStream.option("checkpointLocation", os.path.join(root, "_chk", name))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )

    def finish() -> DataFrame:
        query.awaitTermination()
        spark = headers.sparkSession
        none = spark.createDataFrame([], headers.schema).join(spark.createDataFrame([], details.schema), key)
        changes = summarise(none)
        stored = f"{folder}/changes"
        return spark.read.schema(changes.schema).parquet(f"{stored}/batch=*") if exists(spark, stored) else changes

    return finish


def _run_aggregate(aggregate: DataFrame, keys: list[str], result: str, checkpoint: str) -> DataFrame:
    """Bring a streaming aggregate up to date and return the latest row of each key."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch={epoch_id}")

    query = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = aggregate.sparkSession
    schema = T.StructType([*aggregate.schema.fields, T.StructField("batch", T.LongType())])
    changes = spark.read.schema(schema).parquet(result) if exists(spark, result) else spark.createDataFrame([], schema)
    values = [c for c in aggregate.columns if c not in keys]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest")).select(*keys, "latest.*")


def _valid() -> F.Column:
    return (F.col("applied") == 1) & (F.col("voided") == 0)


def _start_paid_lines(
    spark: SparkSession, location: str, keep: F.Column, summarise: Callable[[DataFrame], DataFrame], root: str, name: str
) -> Callable[[], DataFrame]:
    headers = read_stream(spark, location, "payments").where(keep).select("payment_id", "supplier_id")
    lines = read_stream(spark, location, "payment_lines").select("line_id", "payment_id", "installment_id", "paid_local")
    return _start_matches(headers, lines, "payment_id", "line_id", summarise, root, name)


def installment_paid(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Running total paid per installment from valid payment lines (any company)."""

    def totals(lines: DataFrame) -> DataFrame:
        named = lines.where(F.col("installment_id").isNotNull()).groupBy("installment_id")
        return named.agg(F.count(F.lit(1)).alias("lines"), F.sum(nz(F.col("paid_local"))).cast(AMOUNT).alias("paid_local_total"))

    changes = _start_paid_lines(spark, location, _valid(), totals, root, "paid_lines")()
    return changes.groupBy("installment_id").agg(
        F.sum("lines").alias("lines"), F.sum("paid_local_total").cast(AMOUNT).alias("paid_local_total")
    )


def daily_payments(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Valid payments per company and payment day, late entries included.

    No watermark: a day's count must change however late its entries come,
    and the state holds one small row per company and day.
    """
    payments = read_stream(spark, location, "payments").where(_valid())
    counts = payments.groupBy("company_id", F.col("doc_date").cast("date").alias("pay_day")).agg(
        F.count(F.lit(1)).alias("payments")
    )
    return _run_aggregate(
        counts, ["company_id", "pay_day"], os.path.join(root, "daily_payments"), os.path.join(root, "_chk", "daily")
    )


def supplier_open_balance(spark: SparkSession, location: str, root: str, company_id: int = 100) -> DataFrame:
    """A company's charged, paid and open amounts per supplier, from four streams."""
    company = F.col("company_id") == F.lit(company_id)
    charges = read_stream(spark, location, "charges").where(company).select(
        "charge_id", "company_id", "supplier_id", "doc_type_id", "currency_id", "exchange_rate", "foreign_rate"
    )
    installments = read_stream(spark, location, "installments").select("installment_id", "charge_id", "principal", "vat")
    ctx = (
        spark.read.schema(SCHEMAS["companies"]).parquet(table_path(location, "companies"))
        .join(spark.read.schema(SCHEMAS["ap_config"]).parquet(table_path(location, "ap_config")), "company_id", "left")
        .select(
            "company_id",
            "local_currency_id",
            F.coalesce("fx_doc_type_id", F.lit(0).cast("bigint")).alias("fx_doc_type_id"),
        )
    )
    factor = local_factor(F.col("currency_id"), F.col("local_currency_id"), F.col("exchange_rate"), F.col("foreign_rate"))
    amount = converted(F.col("principal") + F.col("vat"), factor)
    is_fx = F.col("doc_type_id") == F.col("fx_doc_type_id")
    amount = gate(amount, is_fx, F.col("currency_id") == F.col("local_currency_id"))

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT)

    def charged(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(ctx), "company_id").groupBy("supplier_id").agg(total(amount).alias("charged"))

    def paid(rows: DataFrame) -> DataFrame:
        return rows.groupBy("supplier_id").agg(total(F.col("paid_local")).alias("paid"))

    # Both pairs of streams run at once: neither needs the other's results.
    charges_done = _start_matches(charges, installments, "charge_id", "installment_id", charged, root, "charged_installments")
    payments_done = _start_paid_lines(spark, location, company & _valid(), paid, root, "company_paid_lines")
    sides = charges_done().unionByName(payments_done(), allowMissingColumns=True)
    out = sides.groupBy("supplier_id").agg(total(F.col("charged")).alias("charged"), total(F.col("paid")).alias("paid"))
    return out.select("supplier_id", "charged", "paid", (F.col("charged") - F.col("paid")).cast(AMOUNT).alias("open"))
