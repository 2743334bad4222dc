"""Token ids of a corpus in bit-packed files.

Documents are dealt by ranges of their id, encoded, and packed with the fewest
bits that hold the vocabulary.  A row of the written table is a block: the
packed ids of some whole documents in order, with the place of each document
in the block.  The place of any id is a multiplication away, so one document
or any stretch of the corpus can be read without unpacking what comes before,
and the block's own position lets the reader skip files.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payables.llm.texts import slices

#: Ids after which a block is closed; a block holds whole documents, so a longer document makes a longer block.
BLOCK_IDS = 1 << 18
#: Words whose ids a Python worker keeps; later ones are encoded again where they occur.
REMEMBERED_WORDS = 1_200_000
#: Ends a document in a list of words; no word is a space.
_END = " "


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word only once.

    The tokenizer splits a text before every space or line feed that stands
    alone between two words, so the ids of a text are those of its words, each
    with the character before it.  Texts with any other white space, or with a
    string that the tokenizer has as a special token, go through it whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.marks = {mark: int(self._whole(mark)[0]) for mark in ".,"}
        self.number: dict[str, int] = {_END: 0}
        self.ids, self.starts, self.sizes = array("i", [end_id]), array("q", [0]), array("i", [1])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.starts), len(self.starts) + len(words))))
        self.starts.frombytes((starts + len(self.ids)).astype(np.int64).tobytes())
        self.sizes.frombytes(sizes.astype(np.int32).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def _forget_after(self, count: int) -> None:
        while len(self.number) > count:
            self.number.popitem()
        del self.ids[self.starts[count] :], self.starts[count:], self.sizes[count:]

    def _learn(self, words: list[str], before: str) -> None:
        """Remember the ids of words that follow a space or a line feed."""
        if not words:
            return
        plain = [w[1:] if w[0] in "\n\r" else w for w in words]
        ids = self._whole(before + before.join(plain))
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) != len(words):  # a word that the tokenizer joins or splits otherwise
            parts = [self._whole(before + w) for w in plain]
            ids, starts = np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts[:-1]])
        sizes = np.diff(np.append(starts, len(ids)))
        # The first word of a text, marked by a carriage return, has no character before it.
        first = np.array([w[0] == "\r" for w in words])
        self._remember(words, ids, starts + first, sizes - first)

    def _learn_closed(self, words: list[str]) -> None:
        """Remember words that end in one full stop or comma after a letter or digit: the mark is a token of its own."""
        if not words:
            return
        ids, sizes = self._gather([w[:-1] for w in words])
        ends = np.cumsum(sizes)
        ids = np.insert(ids, ends, [self.marks[w[-1]] for w in words])
        self._remember(words, ids, ends - sizes + np.arange(len(words)), sizes + 1)

    def _gather(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of remembered words end to end, and how many each has."""
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        starts, sizes = np.frombuffer(self.starts, np.int64)[numbers], np.frombuffer(self.sizes, np.int32)[numbers]
        ends = np.cumsum(sizes, dtype=np.int64)
        return np.frombuffer(self.ids, np.int32)[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])], sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by the end id, and how many each has."""
        words: list[str] = []
        counts, whole = [], {}
        for at, text in enumerate(texts):
            before = len(words)
            if text and " ".join(text.split()) == text.replace("\n", " ") and not self.added.search(text):
                own = text.replace("\n", " \n").split(" ")
                own[0] = "\r" + own[0]
                words += own
            elif text:
                whole[at] = self._whole(text)
            words.append(_END)
            counts.append(len(words) - before)
        known = len(self.number)
        unknown = set(words).difference(self.number)
        closed = [w for w in unknown if w[-1] in self.marks and w[-2:-1].isalnum()]
        unknown = unknown.difference(closed).union(w[:-1] for w in closed if w[:-1] not in self.number)
        self._learn([w for w in unknown if w[0] not in "\n\r"], " ")
        self._learn([w for w in unknown if w[0] in "\n\r"], "\n")
        self._learn_closed(closed)
        ids, sizes = self._gather(words)
        per_text = np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]]), dtype=np.int64)
        if whole:
            parts = np.split(ids, np.cumsum(per_text)[:-1])
            parts = [np.append(whole[i], part) if i in whole else part for i, part in enumerate(parts)]
            ids, per_text = np.concatenate(parts), np.array([len(p) for p in parts])
        if len(self.number) > REMEMBERED_WORDS:
            self._forget_after(max(known, 1))
        return ids, per_text


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which remembers its words."""
    return WordEncoder(tokenizer_file, end_id)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` (32 at most), least significant bit first, without gaps."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the one numbered ``start``; only their own bytes are touched."""
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    raw = np.frombuffer(packed, np.uint8, last - first, first)
    if bits % 8 == 0:
        wide = np.zeros((count, 4), np.uint8)
        wide[:, : bits // 8] = raw.reshape(count, bits // 8)
    else:
        own = np.unpackbits(raw, bitorder="little")[start * bits - first * 8 :][: count * bits]
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = own.reshape(count, bits)
        wide = np.packbits(wide, axis=1, bitorder="little")
    return wide.view("<u4").ravel()


_BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("first", pa.int64()),
        ("n_ids", pa.int64()),
        ("bits", pa.int32()),
        ("documents", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)
_BLOCK_DDL = "shard int, first long, n_ids long, bits int, documents array<long>, offsets array<long>, packed binary"


def _write_blocks(batches, tokenizer_file, end_id, bits, block_ids) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_file, end_id)
    shard, first = TaskContext.get().partitionId(), 0
    held = 0
    documents: list = []
    parts: list[np.ndarray] = []
    sizes: list[int] = []

    def block():
        ends = np.cumsum(sizes)
        row = [shard, first, int(ends[-1]), bits, documents, [0, *ends[:-1].tolist()], pack(np.concatenate(parts), bits)]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _BLOCK)], schema=_BLOCK)

    for part in slices(batches, "text", 2_000_000):
        ids, counts = encoder.encode([t or "" for t in part.column("text").to_pylist()])
        for document, own in zip(part.column("id").to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
            documents.append(document)
            parts.append(own)
            sizes.append(len(own))
            held += len(own)
            if held >= block_ids:
                yield block()
                first, held = first + held, 0
                documents, parts, sizes = [], [], []
    if documents:
        yield block()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every text, close it with ``end_id``, and write the ids in ascending order of the document id.

    ``tokenizer_file`` is a byte-level tokenizer in the JSON format of the
    tokenizers library, at the same place on every machine.  NULL and empty
    texts have the end id alone.  Documents with equal ids keep their rows, in
    no fixed order among themselves; NULL ids come first.
    """
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id, 1)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    write = partial(_write_blocks, tokenizer_file=tokenizer_file, end_id=end_id, bits=int(largest).bit_length(), block_ids=block_ids)
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _BLOCK_DDL).write.option(
        "compression", "none"
    ).parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``first`` counted from the start of the corpus; one row per file is summed for that."""
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(bases), "shard").withColumn("first", F.col("first") + F.col("base")).drop("base")


def _read_blocks(batches, with_ids) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            b = {name: batch.column(name)[row].as_py() for name in ("first", "n_ids", "bits", "documents", "offsets", "packed")}
            parts = [unpack(b["packed"], b["bits"], s, e - s) for s, e in zip(b["offsets"], [*b["offsets"][1:], b["n_ids"]])]
            columns = {
                "id": pa.array(b["documents"], pa.int64()),
                "start": pa.array([b["first"] + s for s in b["offsets"]], pa.int64()),
                "n_tokens": pa.array([len(p) for p in parts], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document: id, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if asked for, ``ids``."""
    ddl = "id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = _placed_blocks(spark, path).mapInArrow(partial(_read_blocks, with_ids=with_ids), ddl)
    return found.withColumnRenamed("id", id_column)


def read_stretch(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids of the corpus from position ``start``, across documents, read from their blocks alone."""
    blocks = _placed_blocks(spark, path).where((F.col("first") < start + count) & (F.col("first") + F.col("n_ids") > start))
    parts = []
    for b in blocks.orderBy("first").toLocalIterator():
        low, high = max(start, b["first"]), min(start + count, b["first"] + b["n_ids"])
        parts.append(unpack(bytes(b["packed"]), b["bits"], low - b["first"], high - low))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
