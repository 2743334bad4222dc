"""Jobs that apply each text operator to the tables of a folder and return its result.

Each takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables
from payables.llm.decontaminate import benchmark_matches
from payables.llm.hard_negatives import hard_negatives
from payables.llm.packing import pack_sequences
from payables.llm.periodic_runs import periodic_runs
from payables.llm.pii import personal_data
from payables.llm.quality_rules import clean_by_lines
from payables.llm.repeated_passages import repeated_passages as find_repeated_passages
from payables.llm.shared_substrings import without_shared_substrings
from payables.llm.simhash import near_duplicates as find_near_duplicates
from payables.llm.site_quality import site_quality as judge_by_site
from payables.llm.tokens import read_documents, write_token_files
from payables.llm.toxicity import toxicity_scores, train_grammar

#: Bytes of text in a training sequence of a byte-level model.
SEQUENCE_BYTES = 4096
#: Scores from which a document counts as toxic.
TOXIC_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """Every fourth document, by the checksum of its id: kept from all training, for measuring."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4)) == 2


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts, a digest of the pattern spans, and all spans."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(table(spark, folder, "documents"))
    digest = F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), digest, listed("spans").alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source, and its language within the source."""
    labels = table(spark, folder, "labels")
    return judge_by_site(table(spark, folder, "documents"), labels, F.col("source"), F.col("lang"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return find_near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to packed files and return each document's place and checksum from them."""
    path = f"{WorkingTables(spark, 'tokens').folder}/ids"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return read_documents(spark, path, with_ids=False)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    grammar = train_grammar(docs, table(spark, folder, "labels"), ~held_out())
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return toxicity_scores(docs, grammar).select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences for a byte-level model; near duplicates never share one."""
    docs = table(spark, folder, "documents")
    groups = find_near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    rows = _measured(docs).join(groups, "doc_id", "left")
    cluster = F.coalesce(F.col("component_id").cast("string"), F.col("same_text"))
    return pack_sequences(rows, F.col("size"), F.col("source"), cluster, SEQUENCE_BYTES)


def _measured(docs: DataFrame) -> DataFrame:
    """What packing needs to know of each document: its bytes with an end mark, its source, and a mark of equal texts."""
    same_text = F.concat(F.lit("text "), F.xxhash64("text").cast("string")).alias("same_text")
    return docs.select("doc_id", (F.octet_length("text") + 1).alias("size"), "source", same_text)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack texts by their bytes and an end mark; equal texts never share a sequence, nor do two of one source."""
    return pack_sequences(_measured(docs), F.col("size"), F.col("source"), F.col("same_text"), SEQUENCE_BYTES)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window_words=10)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return clean_by_lines(table(spark, folder, "documents")).drop("clean_text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with others in passages of over fifty words."""
    return find_repeated_passages(table(spark, folder, "documents"), passage_words=51)


def periodic_text(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in every document: how many, the longest, and digests of all runs and of the text without them."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def shared_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of fifty bytes stay in the first document that has them."""
    found = without_shared_substrings(table(spark, folder, "documents"), min_bytes=50)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return found.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def every_hundredth_anchor(vectors: DataFrame) -> DataFrame:
    """Hard negatives of the rows whose id is divisible by 100."""
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=10, percent=(30, 90), scale=256)
