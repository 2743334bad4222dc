"""Personal data in text: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and
international phone numbers.  A linear-chain CRF over word shapes adds contact
details in other forms (``contact``) and passwords, tokens and keys
(``secret``).  Only words with a digit or an @ can be part of such a span, so
every other word is known to be outside; the chain falls apart there into short
runs, and decoding the runs gives the best tags of the whole text.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.llm.crf import LinearChain
from payables.llm.pii_examples import EXAMPLES
from payables.llm.texts import map_texts, slices

#: In this order at equal starts.
KINDS = ("email", "ip", "card", "phone", "contact", "secret")
TAGS = ("O", "contact", "more contact", "secret", "more secret")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind keeps long numbers from being tried from each of their digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
#: Up to the last ``=`` or ``:`` a marked word is a name, not a value.
_VALUE = re.compile(r"[^=:]*$")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the exact patterns; per kind leftmost and without overlap."""
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            spans.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(free, at + 1))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _shape(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1+", re.sub(r"[a-zß-ÿ]", "a", re.sub(r"[A-ZÀ-Þ]", "A", re.sub(r"[0-9]", "9", word[:40]))))


def _features(text: str, start: int, end: int) -> list[str]:
    """What the tagger sees of a word: its shape and size, and the words just before it."""
    word = text[start:end]
    digits = sum(c in "0123456789" for c in word)
    letters = sum(map(str.isalpha, word))
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start].lower())[-2:]
    name = re.findall(r"[^\W\d_]+", word.lower())[:1]
    return [
        "any", f"shape {_shape(word)}", f"begins {_shape(word[:2])}", f"size {min(len(word) // 4, 6)}", f"digits {min(digits, 8)}",
        f"mixed {letters > 2 and digits > 2} {len(word) > 9}", *(f"after {w}" for w in before), *(f"names {w}" for w in name if re.search("[=:]", word)),
    ]


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Words with a digit or an @, in runs that no other word interrupts."""
    runs: list[list[tuple[int, int]]] = []
    for m in _MARKED.finditer(text):
        if runs and not text[runs[-1][-1][1] : m.start()].strip():
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
    return runs


def train_tagger(examples: list[str] = EXAMPLES) -> LinearChain:
    """Fit the tagger to a labelled table in the form of ``pii_examples``."""
    runs, tags = [], []
    for example in examples:
        text, spans = "", []
        for part in re.split(r"(\[(?:contact|secret):[^\]]*\])", example):
            if m := re.fullmatch(r"\[(contact|secret):([^\]]*)\]", part):
                spans.append((m[1], len(text), len(text) + len(m[2])))
                part = m[2]
            text += part
        for run in _runs(text):
            runs.append([_features(text, *word) for word in run])
            tags.append([])
            for start, end in run:
                kind, begin = next(((k, s) for k, s, e in spans if s < end and start < e), ("O", 0))
                tags[-1].append(kind if kind == "O" or start <= begin else f"more {kind}")
    return LinearChain(TAGS).fit(runs, tags)


def tagged_spans(texts: list[str], tagger: LinearChain) -> list[list[Span]]:
    """What the tagger finds in each text."""
    runs = [(i, run) for i, text in enumerate(texts) for run in _runs(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), tags in zip(runs, tagger.decode([[_features(texts[i], *word) for word in run] for i, run in runs])):
        for (start, end), tag in zip(run, tags):
            kind = tag.removeprefix("more ")
            if tag == "O":
                continue
            if tag != kind and found[i] and found[i][-1][0] == kind:
                found[i][-1] = (kind, found[i][-1][1], end)
            else:
                value = _VALUE.search(texts[i], start, end)
                found[i].append((kind, value.start() if value and value.start() < end else start, end))
    return found


def find_spans(texts: list[str], tagger: LinearChain) -> list[tuple[list[Span], list[Span]]]:
    """Per text the spans of the patterns, and these with the tagger's where it meets none of them."""
    out = []
    for text, more in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        out.append((base, in_order(base + added)))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
_DDL_SPANS = "array<struct<kind: string, start: int, stop: int>>"


def _find(batch, texts, tagger):
    found = find_spans(texts, tagger.value)
    base, every = ([[dict(zip(("kind", "start", "stop"), s)) for s in f[part]] for f in found] for part in (0, 1))
    return {"id": batch.column("id"), "pattern_spans": base, "spans": every}


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with ``pattern_spans`` and ``spans`` (these and the tagger's).

    Spans count code points, ends exclusive, and come by start, then in the
    order of :data:`KINDS`.  NULL and empty texts have none.  Repeated rows
    keep their rows, NULL ids stay NULL, and other columns are ignored.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger())
    schema = pa.schema([("id", pa.int64()), ("pattern_spans", _SPANS), ("spans", _SPANS)])
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ddl = f"id long, pattern_spans {_DDL_SPANS}, spans {_DDL_SPANS}"
    return map_texts(rows, "text", partial(_find, tagger=tagger), schema, ddl).withColumnRenamed("id", id_column)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, done = [], 0
    for kind, start, end in _joined(spans):
        parts += [text[done:start], f"[{kind.upper()}]"]
        done = end
    return "".join(parts) + text[done:]


def _joined(spans: list[Span]) -> list[Span]:
    joined: list[Span] = []
    for kind, start, end in in_order(spans):
        if joined and start < joined[-1][2]:
            joined[-1] = (joined[-1][0], joined[-1][1], max(end, joined[-1][2]))
        else:
            joined.append((kind, start, end))
    return joined


def _mask(batches, tagger, text_column):
    for part in slices(batches, text_column):
        texts = part.column(text_column).to_pylist()
        found = find_spans([t or "" for t in texts], tagger.value)
        masked = [t if t is None else mask(t, every) for t, (_, every) in zip(texts, found)]
        at = part.schema.get_field_index(text_column)
        yield part.set_column(at, part.schema.field(at), pa.array(masked, part.schema.field(at).type))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` masked; all rows and columns stay, NULL texts too."""
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger())
    return docs.mapInArrow(partial(_mask, tagger=tagger, text_column=text_column), docs.schema)
