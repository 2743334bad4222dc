import random
import re
from collections import Counter

from payables.llm.quality_rules import clean_by_lines, failed_rule

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


def test_counts_match_counting_one_by_one(spark):
    draw = random.Random(8)
    words = ["a", "the", "Äß", "x|y", "50%", "\x1c", " ", "end."]
    texts = [None, "", " ", "\n\n", "one", "a a a a a a a a a", "a b c d e f g h", "x\ny\nx\nx \n x"]
    for i in range(60):
        part = " ".join(draw.choices(words, k=draw.randint(1, 40)))
        texts.append(draw.choice([" ", "\n", "\r\n"]).join([part] * draw.randint(1, 3) + draw.choices(words, k=i)))
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = clean_by_lines(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: slow_counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_failed_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    prose = "It rained for three days, and on the fourth the river came over its banks and took the old bridge with it."
    menu = "Home | News | Sport | Contact"
    docs = [(1, f"{menu}\n{prose}\nAll rights reserved."), (2, f"{prose[:60]}\n" + "\n".join(f"{menu} {i}" for i in range(9)))]
    rows = {r.doc_id: r for r in clean_by_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[1].clean_text == prose and rows[1].kept
    assert not rows[2].base_failed and not rows[2].kept


def test_rules():
    assert failed_rule("A sentence.") is None
    assert failed_rule("He left, and then the line breaks") is None
    assert failed_rule("Products Prices Contact") == "unpunctuated"
    assert failed_rule("a$$$ b%%% c***") == "unpunctuated"
    assert failed_rule("© 2020 Example") == "boilerplate"
