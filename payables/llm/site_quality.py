"""Quality of documents from their own text and from the sites they come from.

A classifier gives each document a probability of good quality.  The share of
good documents of a host, and of a path on it, is then estimated from all of
their documents by hierarchical empirical Bayes: a path with few documents is
drawn towards its host, a host with few towards the whole corpus, each as
strongly as the observed spread between sites suggests.  A document's own
evidence is finally combined with the share of its path.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.functions.skew import join_dealt
from payables.functions.storage import WorkingTables
from payables.llm.logistic import Logistic
from payables.llm.texts import map_texts

#: Labelled documents on which the classifier is fitted, taken by a hash of their id.
TRAINING_DOCUMENTS = 20_000
FEATURES = ("size", "word_length", "distinct", "repeats_last", "capitals", "symbols", "bars", "repeated_lines", "ended_lines")
#: Shares are kept this far from 0 and 1.
LEAST_SHARE = 0.001
#: Words among which distinct ones are counted; in longer texts their share falls with the length.
BLOCK_WORDS = 200


def distinct_share(words: list[str]) -> float:
    """Mean share of distinct words over consecutive blocks; the last block of a longer text reaches back to be whole."""
    last = max(0, len(words) - BLOCK_WORDS)
    starts = [*range(0, last, BLOCK_WORDS), last]
    return sum(len(set(words[at : at + BLOCK_WORDS])) for at in starts) / len(starts) / min(len(words) + 1, BLOCK_WORDS)


def text_features(text: str) -> list[float]:
    """What the classifier sees of a text, in the order of :data:`FEATURES`."""
    words = text.split()
    n = len(words) + 1
    lines = [line for line in text.split("\n") if line]
    return [
        min(np.log(n), 5.0),
        min(len(text) / n, 20.0),
        distinct_share(words),
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(text.count, "#*$%&<>!")) / n,
        text.count("|") / n,
        1 - len(set(lines)) / max(len(lines), 1),
        sum(line[-1] in ".!?…\"'”»)" for line in lines) / max(len(lines), 1),
    ]


def _measure(batch, texts):
    return {"id": batch.column("id"), "host": batch.column("host"), "path": batch.column("path"), "features": [text_features(t) for t in texts]}


def _logit(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(LEAST_SHARE)), F.lit(1 - LEAST_SHARE))
    return F.log(bounded / (1 - bounded))


def prior_strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior of a group weighs, by the method of moments.

    ``groups`` has ``n`` and ``good`` (the sum of probabilities); ``mean`` is
    each group's prior share.  The less the groups differ beyond chance, the
    stronger the prior.
    """
    share = F.col("good") / F.col("n")
    seen, chance, spread = groups.agg(
        F.sum("n"), F.sum(mean * (1 - mean)), F.sum(F.col("n") * (share - mean) * (share - mean))
    ).first()
    if not seen:
        return 1.0
    between = max((spread - chance) / seen, 1e-6)
    average = groups.agg(F.sum(F.col("n") * mean * (1 - mean)) / F.sum("n")).first()[0]
    return float(min(max(average / between - 1, 1.0), 1e6))


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.3,
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """One row per row of ``docs`` with its ``quality`` (0 to 1) and whether it is ``kept``.

    ``labels`` has the id and ``quality`` (0 or 1) of some documents; up to
    ``training_documents`` of them train the classifier.  ``text_quality`` is
    the text's own evidence, ``host_share`` and ``path_share`` are the estimated
    shares of good documents.  Rows of ``threshold`` and more are kept.

    NULL and empty texts are judged as texts without words.  NULL hosts and
    paths form groups of their own.  Repeated rows keep their rows, NULL ids
    stay NULL, and other columns are ignored.
    """
    spark = docs.sparkSession
    tables = WorkingTables(spark, "site-quality")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        F.col(text_column).alias("text"),
    )
    schema = pa.schema([("id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("features", pa.list_(pa.float64()))])
    measured = tables.save(map_texts(rows, "text", _measure, schema, "id long, host string, path string, features array<double>"), "features")

    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col("quality").isNotNull())
        .groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(training_documents)
    )
    training = measured.join(F.broadcast(chosen), "id").select("features", "label").limit(training_documents).collect()
    model = Logistic.fit(np.array([r.features for r in training]).reshape(-1, len(FEATURES)), np.array([r.label for r in training]))
    weights = model.weights[1:] / model.scale
    logit = F.lit(float(model.weights[0] - weights @ model.centre))
    for i, weight in enumerate(weights):
        logit += F.col("features")[i] * float(weight)
    judged = measured.select("id", "host", "path", (1 / (1 + F.exp(-logit))).alias("text_quality"))

    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good"))
    paths = tables.save(paths, "paths")
    total = paths.agg((F.sum("good") + 0.5) / (F.sum("n") + 1)).first()[0]
    overall = F.lit(float(total if total is not None else 0.5))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    strength = prior_strength(hosts, overall)
    hosts = hosts.select("host", ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("host_share"))
    paths = join_dealt(paths, hosts, ["host"], "path")
    strength = prior_strength(paths, F.col("host_share"))
    shares = paths.select(
        "host", "path", "host_share", ((F.col("good") + strength * F.col("host_share")) / (F.col("n") + strength)).alias("path_share")
    )
    combined = _logit(F.col("text_quality")) + _logit(F.col("path_share")) - _logit(overall)
    return (
        join_dealt(judged, shares, ["host", "path"], "id")
        .withColumn("quality", 1 / (1 + F.exp(-combined)))
        .select(F.col("id").alias(id_column), "text_quality", "host_share", "path_share", "quality", (F.col("quality") >= threshold).alias("kept"))
    )
