"""Finding benchmark passages in a corpus with a distributed positional inverted index.

Each task indexes the documents it holds: for every word that the test items
use, the positions at which it stands.  A passage of a test item is looked up
from its rarest word: the positions of that word give the places where the
passage could begin, and the lists of the other words, taken from the next
rarest on and shifted by the word's place in the passage, leave those where it
does.  Documents never leave their task, so the index is not shuffled and no
word, however common, gathers in one place.

The test items are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.llm.texts import map_texts

#: Words are runs of a-z, 0-9 and characters beyond ASCII, once A-Z is in lower case.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
#: Bytes of test items that a task holds at once.
BLOCK_BYTES = 4_000_000
#: Places looked at together while passages are searched; bounds the memory of a task.
PLACES = 1_000_000

_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("text_hash", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("items", pa.list_(pa.string())),
        ("near_items", pa.list_(pa.string())),
    ]
)
_DDL = (
    "id long, text_hash long, n_words long, spans array<struct<start: int, stop: int>>, "
    "items array<string>, near_items array<string>"
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Passages:
    """The passages of some test items, as rows of word numbers, and the items they come from."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for name, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if words:
                for at in range(max(1, len(words) - window_words + 1)):
                    window = tuple(words[at : at + window_words])
                    found.setdefault(window, set()).add(name)
        self.every = self._by_length(found)

    @staticmethod
    def _by_length(found):
        lengths: dict[int, list] = {}
        for window in found:
            lengths.setdefault(len(window), []).append(window)
        return [(np.array(rows, np.int32), [sorted(x for x in found[w] if x is not None) for w in rows]) for rows in lengths.values()]


class PositionalIndex:
    """Positions of the known words in some texts, laid end to end with a gap between them."""

    def __init__(self, texts: list[list[bytes]], vocabulary: dict[bytes, int], gap: int) -> None:
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.begins = gap + np.concatenate(([0], np.cumsum(self.sizes[:-1] + gap))) if texts else np.zeros(0, np.int64)
        self.word_at = np.full(int(self.sizes.sum()) + gap * (len(texts) + 1), -1, np.int32)
        for begin, words in zip(self.begins, texts):
            self.word_at[begin : begin + len(words)] = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
        known = np.flatnonzero(self.word_at >= 0)
        order = np.argsort(self.word_at[known], kind="stable")
        self.postings = known[order]
        self.counts = np.bincount(self.word_at[known], minlength=len(vocabulary))
        self.starts = np.cumsum(self.counts) - self.counts

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, positions, "right") - 1

    def _places(self, windows: np.ndarray, columns: np.ndarray):
        """Where each window would begin, from the postings of one of its words; in bounded portions."""
        words = windows[np.arange(len(windows)), columns]
        counts = self.counts[words]
        chosen = np.flatnonzero(counts)
        for part in np.split(chosen, np.flatnonzero(np.diff(np.cumsum(counts[chosen]) // PLACES)) + 1):
            n = counts[part]
            row = np.repeat(part, n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            yield row, self.postings[np.repeat(self.starts[words[part]], n) + nth] - columns[row]

    def phrases(self, windows: np.ndarray):
        """(window, first position) of each exact occurrence."""
        rarest_first = np.argsort(self.counts[windows], axis=1, kind="stable")
        for row, place in self._places(windows, rarest_first[:, 0]):
            for step in range(1, windows.shape[1]):
                column = rarest_first[row, step]
                both = self.word_at[place + column] == windows[row, column]
                row, place = row[both], place[both]
            yield row, place

    def near(self, windows: np.ndarray, missing: int, slop: int):
        """(window, position) where all words but ``missing`` stand within ``slop`` words of their place.

        One of the ``missing + 1`` rarest words must then be there, and two of
        the ``missing + 2`` rarest, which leaves few places to look at in full.
        """
        first_look = min(missing + 2, windows.shape[1])
        rarest_first = np.argsort(self.counts[windows], axis=1, kind="stable")

        def present(row, place, step):
            column = rarest_first[row, step]
            word, at = windows[row, column], place + column
            return np.any([self.word_at[at + shift] == word for shift in range(-slop, slop + 1)], axis=0)

        for anchor in range(missing + 1):
            for row, place in self._places(windows, rarest_first[:, anchor]):
                count = sum(present(row, place, step).astype(np.int8) for step in range(first_look))
                row, place, count = (x[count >= first_look - missing] for x in (row, place, count))
                count = count + sum(present(row, place, step).astype(np.int8) for step in range(first_look, windows.shape[1]))
                enough = count >= windows.shape[1] - missing
                yield row[enough], place[enough]


def _search(batch, texts, passages, window_words, missing, slop):
    import xxhash

    block: Passages = passages.value
    lists = [words_of(t) for t in texts]
    index = PositionalIndex(lists, block.vocabulary, window_words + slop)
    covered = np.zeros(len(index.word_at) + 1, np.int32)
    items: list[set] = [set() for _ in texts]
    near: list[set] = [set() for _ in texts]
    for windows, names in block.every:
        for row, place in index.phrases(windows):
            np.add.at(covered, place, 1)
            np.add.at(covered, place + windows.shape[1], -1)
            for w, t in set(zip(row.tolist(), index.text_of(place).tolist())):
                items[t].update(names[w])
    for windows, names in block.every:
        length = windows.shape[1]
        for row, place in index.near(windows, missing * length // window_words, slop):
            for w, t in set(zip(row.tolist(), index.text_of(place + length // 2).tolist())):
                near[t].update(names[w])
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    spans: list[list] = [[] for _ in texts]
    for start, stop in zip(edges[::2], edges[1::2]):
        t = int(index.text_of(start))
        spans[t].append({"start": start - index.begins[t], "stop": stop - index.begins[t]})
    return {
        "id": batch.column("id"),
        "text_hash": np.array([xxhash.xxh64_intdigest(t.encode()) for t in texts], np.uint64).view(np.int64),
        "n_words": index.sizes,
        "spans": spans,
        "items": [sorted(x) for x in items],
        "near_items": [sorted(x) for x in near],
    }


def _hit_words(spans: Column) -> Column:
    """Words inside any of the spans, which are sorted and may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reached"))
    return F.aggregate(
        spans,
        start,
        lambda so_far, span: F.struct(
            (so_far.hit + F.greatest(F.lit(0), span.stop - F.greatest(so_far.reached, span.start))).alias("hit"),
            F.greatest(so_far.reached, span.stop).alias("reached"),
        ),
        lambda so_far: so_far.hit,
    )


def _blocks(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> list[DataFrame]:
    named = items.select(F.col(id_column).cast("string"), F.col(text_column))
    total = named.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()[0]
    count = max(1, -(-total // block_bytes))
    return [named.where(F.pmod(F.xxhash64(*named.columns), F.lit(count)) == k) for k in range(count)]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 10,
    near_missing: int = 2,
    near_slop: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per row of ``docs`` with the benchmark passages found in it.

    A passage is ``window_words`` consecutive words of an item, or the whole
    item if it has fewer.  ``spans`` are the stretches of document words that
    lie in an exact occurrence (word numbers, stop exclusive, sorted), ``n_hit``
    counts their words, and ``items`` lists the items they come from, sorted as
    strings.  ``near_items`` lists items of which a stretch of ``window_words``
    occurs with up to ``near_missing`` words missing and the others within
    ``near_slop`` words of their place; of a shorter item, which is looked for as
    a whole, proportionally fewer words may be missing.

    NULL and empty texts have no words; items without words match nothing.
    Repeated items count once.  A passage of an item with a NULL id is hit, but
    not listed.  Repeated documents each keep their row, NULL ids included.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = []
    for block in _blocks(benchmark, item_column, item_text_column, block_bytes):
        passages = Passages([tuple(r) for r in block.collect()], window_words)
        search = partial(
            _search, passages=spark.sparkContext.broadcast(passages), window_words=window_words, missing=near_missing, slop=near_slop
        )
        found.append(map_texts(rows, "text", search, _SCHEMA, _DDL))
    merged = found[0]
    if len(found) > 1:
        for other in found[1:]:
            merged = merged.unionByName(other)
        gathered = [F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("spans", "items", "near_items")]
        merged = merged.groupBy("id", "text_hash", "n_words").agg(*gathered, F.count("*").alias("n"))
        merged = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(found)).cast("int"))))
    listed = [F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")]
    return merged.select(F.col("id").alias(id_column), "n_words", _hit_words(F.col("spans")).alias("n_hit"), "spans", *listed)
