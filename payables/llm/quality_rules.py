"""Rules for text quality that clean a document line by line before judging it.

Each line is held against rules for punctuation, navigation and boilerplate;
lines that fail are taken out.  A document is rejected if too much of its text
went that way, or if as a whole it is too short or repeats itself too much.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
#: Marks that end a sentence, a quotation or a bracket, in Latin and CJK text.
SENTENCE_ENDS = tuple(".!?:;…\"'”’»)]。！？")
#: A line with this share of symbols among its characters is not a sentence.
MOST_SYMBOLS = 0.1
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    "|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|©|copyright \\d{4}"
    "|subscribe to our newsletter|click here to|skip to (?:main )?content"
)
#: Separators between the entries of a menu.
MENU = re.compile(r"[|»›•·]")

_SCHEMA = pa.schema(
    [("id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [(name, pa.int64()) for name in ("n_unpunctuated", "n_navigation", "n_boilerplate")]
    + [("lost_share", pa.float64()), ("clean_text", pa.string())]
)
_DDL = (
    "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_unpunctuated long, n_navigation long, n_boilerplate long, lost_share double, clean_text string"
)


def failed_rule(line: str) -> str | None:
    """The first rule that a line with words fails: ``navigation``, ``boilerplate`` or ``unpunctuated``."""
    short = len(line) < 200
    if short and len(MENU.findall(line)) >= 2 or line.count("|") * 20 > len(line):
        return "navigation"
    if short and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if sum(map(line.count, SYMBOLS)) > MOST_SYMBOLS * len(line):
        return "unpunctuated"
    if line.endswith(SENTENCE_ENDS):
        return None
    # A line that breaks off still is text if sentences or clauses go before.
    return None if re.search(r"[.!?,;] ", line) else "unpunctuated"


def repeated_window_words(texts: list[list[bytes]], window: int) -> np.ndarray:
    """Per text, the words that lie in a window of ``window`` (a power of two) words found twice or more in it."""
    sizes = np.array([len(t) for t in texts], np.int64)
    numbers: dict[bytes, int] = {}
    code = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    if len(code) < window:
        return np.zeros(len(texts), np.int64)
    # Number the pairs of neighbours, then the pairs of pairs, and so on: equal numbers mean equal words.
    step = 1
    while step < window:
        _, code = np.unique(code[:-step] * (len(code) + len(numbers)) + code[step:], return_inverse=True)
        step *= 2
    inside = np.flatnonzero(owner[: len(code)] == owner[window - 1 :])
    key = owner[inside] * len(owner) + code[inside]
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(owner) + 1, np.int64)
    np.add.at(covered, inside[twice], 1)
    np.add.at(covered, inside[twice] + window, -1)
    return np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=len(texts))


def _measure(batch, texts, window):
    # Bytes split at ASCII white space alone.
    words = [t.encode().split() for t in texts]
    out = {name: [] for name in _SCHEMA.names}
    for text, own in zip(texts, words):
        seen: set[str] = set()
        counts = {"navigation": 0, "boilerplate": 0, "unpunctuated": 0}
        kept, lost, whole, repeated = [], 0, 0, 0
        for line in text.split("\n"):
            bare = line.strip(" \t\r\v\f")
            if not bare:
                kept.append(line)
                continue
            repeated += line in seen
            seen.add(line)
            whole += len(bare)
            if rule := failed_rule(bare):
                counts[rule] += 1
                lost += len(bare)
            else:
                kept.append(line)
        out["n_words"].append(len(own))
        out["word_chars"].append(len(text) - sum(map(text.count, " \t\n\v\f\r")))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_dup_lines"].append(repeated)
        for rule, count in counts.items():
            out[f"n_{rule}"].append(count)
        out["lost_share"].append(lost / whole if whole else 0.0)
        out["clean_text"].append("\n".join(kept))
    return out | {"id": batch.column("id"), "n_repeat_words": repeated_window_words(words, window)}


def clean_by_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 8,
    least_words: int = 20,
    most_repeated: int = 30,
    most_lost: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: its counts, the text without failed lines, and whether it is kept.

    ``n_repeat_words`` counts words in windows of ``window_words`` (a power of
    two) that occur twice or more in the text.  ``base_failed`` marks texts of
    fewer than ``least_words`` words or with more than ``most_repeated``
    percent of repeated words.  ``kept`` also asks that no more than
    ``most_lost`` of the characters stand in failed lines.

    NULL and empty texts have no words and are not kept.  Repeated rows keep
    their rows; NULL ids stay NULL; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    measured = map_texts(rows, "text", partial(_measure, window=window_words), _SCHEMA, _DDL)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        measured.withColumnRenamed("id", id_column)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("lost_share") <= most_lost))
    )
