import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from payables.llm import tokens
from payables.llm.tokens import WordEncoder, pack, read_documents, read_stretch, unpack, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    draw = random.Random(2)
    words = ["the", "don't", "'s", "Straße", "x=1;", "<|endoftext|>", "été", "12,345", "日本語", "Ġ", "a b", "\x1c", "😀!"]
    gaps = [" ", " ", " ", " ", "\n", "\n", "  ", "   ", "\n\n", " \n", "\n ", "\t", " \t \n "]
    texts = [None, "", " ", "\n", "a", " a", "a ", "\na\n", "a\n\n\nb   c"]
    for i in range(150):
        few = gaps[: 6 if i % 2 else None]
        texts.append("".join(draw.choice(words) + draw.choice(few) for _ in range(draw.randint(1, 60))) + "end")
    return texts


@pytest.mark.parametrize("remembered", [1_000_000, 40, 0])
def test_encoder_gives_the_tokenizer_s_own_ids(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    plain = Tokenizer.from_file(TOKENIZER)
    encoder = WordEncoder(TOKENIZER, 2)
    texts = [t or "" for t in made_up_texts()] + ["a. .. , x, x,, 's. ²."]
    for _ in range(2):  # the second time from memory
        parts = []
        for at in range(0, len(texts), 50):
            ids, counts = encoder.encode(texts[at : at + 50])
            parts += np.split(ids, np.cumsum(counts)[:-1])
        for text, own in zip(texts, parts, strict=True):
            assert own.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], text


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 24, 31, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    for start, count in ((0, 1003), (1, 1), (7, 0), (513, 400), (1002, 1)):
        assert unpack(packed, bits, start, count).tolist() == ids[start : start + count].tolist()


def test_files_round_trip(spark, tmp_path):
    plain = Tokenizer.from_file(TOKENIZER)
    rows = [(1000 - 3 * i, t, 5) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, 2, block_ids=500)
    start, want, stream = 0, [], []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
        stream += ids
    assert sorted(tuple(r) for r in read_documents(spark, str(tmp_path / "ids")).collect()) == want
    for a, n in ((0, 10), (450, 1200), (start - 5, 100)):
        assert read_stretch(spark, str(tmp_path / "ids"), a, n).tolist() == stream[a : a + n]


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, 2)
    assert read_documents(spark, str(tmp_path / "ids")).collect() == []
