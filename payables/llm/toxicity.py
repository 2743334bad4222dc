"""Toxicity of documents by a weighted finite-state grammar over clauses.

Words are turned into classes (insult, threat, target, negation, report), and
four small transducers run over the classes of a clause, each on the output of
the one before: they mark insults and threats that stand after a negation,
inside reported speech, or with a target.  A clause is accepted if it holds an
insult or a threat at all; the way it was accepted, not the single word,
counts towards the document's score.

Which words are insults, and what each way of accepting a clause weighs, is
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables
from payables.llm.logistic import Logistic
from payables.llm.texts import map_texts, slices

#: Labelled documents from which words and weights are learned, taken by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Word beginnings that the grammar takes for insults, at most.
STEMS = 2_000
#: Letters in a word beginning; a whole word ends in ``$``.
STEM_LETTERS = range(4, 8)

TARGETS = frozenset(
    "you your he she they this that these those him her them du dein ihr er sie dieser diese dieses "
    "tu toi vous il elle ils ce cet cette tú usted él ella ellos ese esa este esta".split()
)
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie niemals ne pas jamais nunca tampoco".split())
REPORTS = frozenset("said says called wrote quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó".split())
THREATS = frozenset("kill hurt destroy beat töten umbringen schlagen tuer frapper détruire matar golpear destruir".split())

#: Ways in which a clause is accepted, the most telling first.
PATTERNS = ("threat", "targeted insult", "insult", "reported", "negated")
#: Words after a negation that it still covers.
NEGATION_REACH = 3

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")


def stems_of(word: str) -> list[str]:
    return [word[:n] for n in STEM_LETTERS if len(word) >= n] + [f"{word}$"]


@dataclass
class Grammar:
    """Insult weights by word beginning, and the weights of the document's features."""

    insults: dict[str, float]
    model: Logistic | None = None

    def __post_init__(self) -> None:
        self.openings = {stem[:4].rstrip("$") for stem in self.insults} | {word[:4] for word in THREATS}

    def insult_weight(self, word: str) -> float:
        return max((self.insults.get(stem, 0.0) for stem in stems_of(word)), default=0.0)

    def tells(self, words: Iterable[str]) -> bool:
        """Whether any word is an insult or a threat; no clause is accepted without one."""
        return any(word[:4] in self.openings and (word in THREATS or self.insult_weight(word) > 0) for word in words)

    def classes(self, words: Iterable[str]) -> list[tuple[str, float]]:
        """The first transducer: words to classes."""
        out = []
        for word in words:
            if weight := self.insult_weight(word):
                out.append(("insult", weight))
            elif word in THREATS:
                out.append(("threat", 1.0))
            else:
                kinds = (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
                out.append((next((kind for kind, listed in kinds if word in listed), "other"), 0.0))
        return out

    @staticmethod
    def negated(tokens):
        """Marks what stands up to ``NEGATION_REACH`` words after a negation."""
        left = 0
        for kind, weight in tokens:
            left = NEGATION_REACH + 1 if kind == "negation" else max(0, left - 1)
            yield ("negated" if left and kind in ("insult", "threat") else kind), weight

    @staticmethod
    def reported(tokens):
        """Marks what follows a verb of saying in its clause."""
        said = False
        for kind, weight in tokens:
            said |= kind == "report"
            yield ("reported" if said and kind in ("insult", "threat") else kind), weight

    @staticmethod
    def targeted(tokens):
        """A threat needs a target in its clause; an insult with one is a targeted insult."""
        tokens = list(tokens)
        aimed = any(kind == "target" for kind, _ in tokens)
        for kind, weight in tokens:
            if kind == "insult":
                yield ("targeted insult" if aimed else "insult"), weight
            elif kind != "threat" or aimed:
                yield kind, weight

    def accept(self, clause: str) -> tuple[str, float] | None:
        """How the clause matches the grammar, with the summed weight of its words; None if it doesn't."""
        words = _WORD.findall(clause)
        if not self.tells(words):
            return None
        tokens = self.targeted(self.reported(self.negated(self.classes(words))))
        found: dict[str, float] = defaultdict(float)
        for kind, weight in tokens:
            if kind in PATTERNS:
                found[kind] += weight
        best = next((p for p in PATTERNS if p in found), None)
        return best and (best, sum(found.values()))

    def features(self, text: str) -> list[float]:
        """Matched clauses per pattern, their weight, and their density in the text."""
        text = text.lower()
        words = _WORD.findall(text)
        counts, heaviest, total = dict.fromkeys(PATTERNS, 0), 0.0, 0.0
        if self.tells(words):
            for clause in _CLAUSE.split(text):
                if match := self.accept(clause):
                    counts[match[0]] += 1
                    heaviest, total = max(heaviest, match[1]), total + match[1]
        matched = sum(counts.values())
        return [*np.log1p(list(counts.values())), heaviest, np.log1p(total), matched / (len(words) + 20)]


def _count_stems(batch, texts):
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, batch.column("toxic").to_pylist()):
        (toxic if label else clean).update({s for w in set(_WORD.findall(text.lower())) for s in stems_of(w)})
    stems = list(toxic | clean)
    return {"stem": stems, "toxic": [toxic[s] for s in stems], "clean": [clean[s] for s in stems]}


def learn_insults(training: DataFrame, stems: int = STEMS) -> dict[str, float]:
    """Word beginnings that are far likelier in toxic documents, with their log odds ratio less its standard error.

    ``training`` has ``text`` and ``toxic`` (0 or 1).  A beginning must occur
    in three toxic documents and in half a percent of them.
    """
    n_toxic, n_clean = (int(x or 0) for x in training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    schema = pa.schema([("stem", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
    counted = map_texts(training, "text", _count_stems, schema, "stem string, toxic long, clean long")
    sums = counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1) / (F.col("clean") + 0.5) * (n_clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = sums.where(F.col("toxic") >= max(3, n_toxic / 200)).withColumn("odds", odds - error).where(F.col("odds") > 2)
    best = telling.orderBy(F.desc(F.col("odds") * F.col("toxic")), "stem").limit(stems)
    return {r.stem: r.odds for r in best.collect()}


def _features(batch, texts, grammar):
    return {"toxic": batch.column("toxic"), "features": [grammar.value.features(t) for t in texts]}


def train_grammar(
    docs: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id", text_column: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> Grammar:
    """Learn insults and weights from the labelled documents for which ``usable`` (on ``labels``) holds.

    At most ``training_documents`` are used, which bounds what is sent to the
    tasks and gathered from them; they are the same ones in every run.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(usable & F.col("toxic").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("labelled_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(training_documents)
    )
    rows = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    training = WorkingTables(spark, "toxicity").save(rows.join(F.broadcast(chosen), "labelled_id"), "training")
    grammar = Grammar(learn_insults(training))
    schema = pa.schema([("toxic", pa.int32()), ("features", pa.list_(pa.float64()))])
    shared = spark.sparkContext.broadcast(grammar)
    found = map_texts(training, "text", partial(_features, grammar=shared), schema, "toxic int, features array<double>").collect()
    features = np.array([r.features for r in found]).reshape(len(found), len(PATTERNS) + 3)
    grammar.model = Logistic.fit(features, np.array([r.toxic for r in found]))
    return grammar


def _score(batch, texts, grammar):
    features = np.array([grammar.value.features(t) for t in texts])
    return {"id": batch.column("id"), "score": grammar.value.model.score(features)}


def toxicity_scores(docs: DataFrame, grammar: Grammar, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, score)`` per row of ``docs``; ``score`` is the probability of a toxic label.

    NULL and empty texts match no clause and get the score of such texts.
    Repeated rows keep their rows, NULL ids stay NULL, and other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64())])
    return map_texts(rows, "text", partial(_score, grammar=shared), schema, "id long, score double").withColumnRenamed("id", id_column)


def _keep(batches, grammar, text_column, threshold):
    for part in slices(batches, text_column):
        features = np.array([grammar.value.features(t or "") for t in part.column(text_column).to_pylist()])
        yield part.filter(pa.array(grammar.value.model.score(features) < threshold))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    return docs.mapInArrow(partial(_keep, grammar=shared, text_column=text_column, threshold=threshold), docs.schema)
