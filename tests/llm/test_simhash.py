import random

import numpy as np
import pytest
import xxhash

from payables.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, ids, max_bits):
    """Smallest id reachable from each row, by comparing all pairs."""
    smallest = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return [smallest[i] for i in range(len(ids))]


def made_up_texts():
    draw = random.Random(5)
    words = ["ALPHA", "beta", "Gämma", "Äpfel", "x y", "d\x1ce", "zeta", "eta", "theta", "iota"]
    base = " ".join(draw.choices(words, k=400))
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three", "a b c d"]
    for _ in range(30):
        edited = base.split(" ")
        edited[draw.randrange(400)] = "edit"
        texts.append(" ".join(edited))
    return texts + [" ".join(draw.choices(words, k=draw.randint(3, 60))) for _ in range(30)] + [base, base]


def test_matches_comparing_all_pairs(spark):
    texts = made_up_texts()
    rows = [(100 - i, t, "clash", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    values = [slow_fingerprint(t or "") for t in texts]
    want = reachable(values, [r[0] for r in rows], 2)
    assert got == {r[0]: (f"{v:016x}", w) for r, v, w in zip(rows, values, want)}


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("paired_group", [0, 4, 1000])
def test_links_keep_components_in_groups_of_any_size(spark, max_bits, paired_group):
    draw = random.Random(max_bits)
    seeds = [draw.getrandbits(64) for _ in range(4)]
    values = set(seeds)
    for seed in seeds:
        for _ in range(25):
            changed = seed
            for _ in range(draw.randint(1, 5)):
                changed ^= 1 << draw.randrange(64)
            values.add(changed)
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in fingerprint_links(df, max_bits, paired_group).collect()]
    unsigned = [v % (1 << 64) for v in values]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= max_bits for a, b in links)
    smallest = {v: v for v in values}
    for _ in values:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = [smallest[v] for v in values]
    assert got == reachable(unsigned, values, max_bits)


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (3, 3), (3, 3)]


def test_shingle_hash_is_the_seeded_xxh64():
    assert fingerprint("ab  CDÄ", 3) == xxhash.xxh64_intdigest("ab cdÄ".encode(), 42)
