"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, at least ``min_repeats`` periods long.  Every word of a run thus
occurs ``min_repeats`` times or more inside it.  That is used first: words that
are too rare within their segment of the text split it, which makes words of
the smaller segments rare in turn, until nothing changes.  In ordinary prose
little or nothing is left.  The surviving segments are then scanned for words
that equal the one ``lag`` places on, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.llm.texts import map_texts

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def numbered(words: list[bytes]) -> np.ndarray:
    """Words as numbers that are equal where the words are."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def frequent_segments(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Segments ``(start, stop)`` in which every word occurs ``min_repeats`` times or more.

    No run reaches beyond its segment.  A segment that a round leaves whole is
    stable and takes no part in the next.
    """
    stable = []
    at = np.flatnonzero(np.bincount(words)[words] >= min_repeats) if len(words) else np.zeros(0, np.int64)
    span = len(words)
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) != 1) - 1
        sizes = np.bincount(segment)
        long_enough = sizes[segment] >= min_words
        at, segment = at[long_enough], segment[long_enough]
        _, word, counts = np.unique(segment * span + words[at], return_inverse=True, return_counts=True)
        rare = counts[word] < min_repeats
        split = np.bincount(segment, rare, len(sizes)) > 0
        whole = at[~split[segment]]
        cuts = np.flatnonzero(np.diff(whole) != 1) + 1
        stable += [(int(part[0]), int(part[-1]) + 1) for part in np.split(whole, cuts) if len(part)]
        at = at[split[segment] & ~rare]
    return sorted(stable)


def _lag_candidates(words: np.ndarray, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags and places where a run of that period may be, smaller lags first.

    A run holds ``min_repeats`` places in a row that are multiples of its
    period, all with the same word, so only multiples of a lag are compared.
    Small lags are looked at one by one; larger ones have few multiples, and
    the same multiple of all of them is looked at together.
    """
    longest = len(words) // min_repeats
    each = min(longest, isqrt(len(words)))
    for lag in range(1, each + 1):
        sampled = words[::lag]
        same = sampled[1:] == sampled[:-1]
        count = len(same) - min_repeats + 2
        found = np.flatnonzero(np.logical_and.reduce([same[i : i + count] for i in range(min_repeats - 1)]))
        yield np.full(len(found), lag), found * lag
    lags, places = [], []
    multiple = 0
    while (last := min(longest, (len(words) - 1) // (multiple + min_repeats - 1))) > each:
        lag = np.arange(each + 1, last + 1)
        sampled = [words[lag * (multiple + i)] for i in range(min_repeats)]
        found = lag[np.logical_and.reduce([sampled[0] == other for other in sampled[1:]])]
        lags.append(found)
        places.append(found * multiple)
        multiple += 1
    if lags:
        lag, place = np.concatenate(lags), np.concatenate(places)
        order = np.argsort(lag, kind="stable")
        yield lag[order], place[order]


def _equal_length(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values two arrays have in common; looks at twice as many each time."""
    size, start, step = min(len(left), len(right)), 0, 16
    while start < size:
        differing = np.flatnonzero(left[start : start + step][: size - start] != right[start : start + step][: size - start])
        if len(differing):
            return start + int(differing[0])
        start, step = start + step, 2 * step
    return size


def _scan(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` of one segment."""
    runs = []
    # The end of the furthest known run at each word: what lies in a run of a smaller period is none of its own.
    reach = np.zeros(len(words), np.int64)
    for lags, places in _lag_candidates(words, min_repeats):
        new = reach[places] <= places + (min_repeats - 1) * lags
        for lag, place in zip(lags[new].tolist(), places[new].tolist()):
            if reach[place] > place + (min_repeats - 1) * lag:
                continue
            after = _equal_length(words[place:], words[place + lag :])
            if after <= (min_repeats - 2) * lag:
                continue
            before = _equal_length(words[:place][::-1], words[: place + lag][::-1])
            start, stop = place - before, place + after + lag
            if stop - start >= max(min_words, min_repeats * lag):
                runs.append((start, stop - start, lag))
                np.maximum(reach[start:stop], stop, out=reach[start:stop])
    return runs


def periodic_runs_of(words: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of numbers, sorted."""
    found = []
    for start, stop in frequent_segments(words, min_words, min_repeats):
        found += [(start + at, length, period) for at, length, period in _scan(words[start:stop], min_words, min_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without what follows the first period of any run, joined by single spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words).decode()


def _find(batch, texts, min_words, min_repeats):
    found, collapsed = [], []
    for text in texts:
        # Bytes split at ASCII white space alone.
        words = text.encode().split()
        runs = periodic_runs_of(numbered(words), min_words, min_repeats)
        found.append([{"start": a, "length": b, "period": c} for a, b, c in runs])
        collapsed.append(_collapsed(words, runs))
    return {"id": batch.column("id"), "runs": found, "collapsed_text": collapsed}


def periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs``, and ``collapsed_text``, in which each run is left once.

    A run ``(start, length, period)`` counts words from 0.  ``period`` is the
    smallest distance at which all its words repeat; ``length`` is at least
    ``min_words`` and ``min_repeats`` (3 or more) periods, and no neighbouring
    word could be added.  Runs are sorted by start and period and may overlap.
    Words are split at ASCII white space and compared as they are; the collapsed
    text has single spaces between them.

    NULL, empty and white texts have no runs and an empty collapsed text.  Rows
    with a NULL id and repeated rows are handled like any other.  Further
    columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = pa.schema([("id", pa.int64()), ("runs", _RUNS), ("collapsed_text", pa.string())])
    ddl = "id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    found = map_texts(rows, "text", partial(_find, min_words=min_words, min_repeats=min_repeats), schema, ddl)
    return found.withColumnRenamed("id", id_column)
