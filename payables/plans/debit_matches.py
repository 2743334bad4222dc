"""Open installments that add up exactly to an unapplied debit.

A payment that was never assigned often settles a few installments in full.
Each debit is matched with one, two or three open installments of its supplier.

Only installments of up to the debit's amount can take part, and of those with
one amount only the first few ids matter, so a supplier with very many open
installments leaves no more rows than there are different amounts.  A
supplier's debits are dealt over a number of tasks, each of which gets these rows
and sorts them once for all its debits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.money import AMOUNT
from payables.functions.storage import WorkingTables

#: Installments in a match at most.
MOST = 3
#: Debits of one supplier that a task searches, on average, until its debits are dealt over :data:`MOST_PARTS` tasks.
TASK_DEBITS = 32
#: Tasks over which a supplier's debits are dealt at most.  Each gets all its installments, so more would copy ever more rows.
MOST_PARTS = 32

_MATCHES = pa.schema([("document_id", pa.int64()), ("installment_ids", pa.list_(pa.int64())), ("only_match", pa.bool_())])
_MATCHES_DDL = "document_id long, installment_ids array<long>, only_match boolean"


class Installments:
    """Amounts of a supplier's open installments, all above zero, in the order of their ids.

    They are sorted once for all debits that are searched in them.  A match is a
    set of places.  Where there are few matches all are listed, by their largest
    amount; where there are many, the first is found early in the order of ids.
    """

    #: Size of a small table of remainders, looked at first as most values that are asked for do not occur.
    REMAINDERS = 1 << 20
    #: Places looked at together in the order of ids.
    STEP = 1 << 13
    #: Matches that are listed.
    LISTED = 64

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._by_value = np.argsort(values, kind="stable")
        self._sorted = values[self._by_value]
        self._seen = np.zeros(self.REMAINDERS, bool)
        self._seen[values & (self.REMAINDERS - 1)] = True

    def _below(self, value: int) -> int:
        return int(np.searchsorted(self._sorted, value))

    def _places_of(self, value: int) -> list[int]:
        return self._by_value[self._below(value) : self._below(value + 1)].tolist()

    def _pairs(self, total: int) -> set[tuple[int, int]] | None:
        """All pairs of places whose values add up to ``total``; None if there are too many to list."""
        first = self._below(total - int(self._sorted[-1]))
        smaller = self._sorted[first : self._below(total // 2 + 1)]
        able = smaller[self._seen[(total - smaller) & (self.REMAINDERS - 1)]]
        at = np.minimum(np.searchsorted(self._sorted, total - able), len(self._sorted) - 1)
        able = np.unique(able[self._sorted[at] == total - able]).tolist()
        if len(able) > self.LISTED:
            return None
        pairs = set()
        for value in able:
            others = self._places_of(total - value)
            for a in self._places_of(value):
                pairs.update((min(a, b), max(a, b)) for b in others if a != b)
                if len(pairs) > self.LISTED:
                    return None
        return pairs

    def _triples(self, total: int) -> set[tuple[int, int, int]] | None:
        """The same for three places, of which the largest value is a third of the total at least."""
        triples = set()
        smallest = self._sorted[: self._below(total // 3 + 1)]
        first, end = self._below(-(-total // 3)), self._below(total)
        together = max(1, self.REMAINDERS // max(1, len(smallest)))
        for start in range(first, end, together):
            rest = total - self._sorted[start : min(start + together, end)]
            able = np.flatnonzero(self._seen[(rest[:, None] - smallest) & (self.REMAINDERS - 1)].any(axis=1))
            for at in (start + able).tolist():
                largest, pairs = int(self._by_value[at]), self._pairs(total - int(self._sorted[at]))
                if pairs is None:
                    return None
                triples.update(tuple(sorted((largest, *pair))) for pair in pairs if largest not in pair)
                if len(triples) > self.LISTED:
                    return None
        return triples

    def _first_pair(self, first: int, total: int) -> tuple[tuple[int, int] | None, bool]:
        """The first pair of places from ``first`` on whose values add up to ``total``, and whether there is another."""
        found = None
        for start in range(first, len(self.values), self.STEP):
            rest = total - self.values[start : start + self.STEP]
            able = np.flatnonzero(self._seen[rest & (self.REMAINDERS - 1)])
            # The last place of the value that is missing, if it has one.
            at = np.searchsorted(self._sorted, rest[able], "right") - 1
            able = able[(at >= 0) & (self._sorted[at] == rest[able]) & (self._by_value[at] > able + start)]
            if not len(able):
                continue
            if found:
                return found, True
            place = start + int(able[0])
            partners = [p for p in self._places_of(total - int(self.values[place])) if p > place]
            found = place, partners[0]
            if len(able) > 1 or len(partners) > 1:
                return found, True
        return found, False

    def best_match(self, total: int) -> tuple[list[int], bool] | None:
        """Places of the fewest, then first, up to three values that add up to ``total``, and whether no other match is as short."""
        single = self._places_of(total)
        if single:
            return single[:1], len(single) == 1
        if not len(self.values):
            return None
        pairs = self._pairs(total)
        if pairs is None:
            return list(self._first_pair(0, total)[0]), False
        matches = pairs or self._triples(total)
        if matches is not None:
            return (list(min(matches)), len(matches) == 1) if matches else None
        found = None
        for place in range(len(self.values)):
            pair, rival = self._first_pair(place + 1, total - int(self.values[place]))
            if pair and (found or rival):
                return found or [place, *pair], False
            found = found or (pair and [place, *pair])
        return found and (found, True)


def best_match(values: np.ndarray, total: int) -> tuple[list[int], bool] | None:
    """:meth:`Installments.best_match` for a single debit."""
    return Installments(values).best_match(total)


def _match(debits: pa.Table, installments: pa.Table) -> pa.Table:
    order = np.argsort(installments.column("installment_id").to_numpy())
    ids, cents = (installments.column(c).to_numpy()[order] for c in ("installment_id", "cents"))
    open_amounts, out = Installments(cents), []
    for document, total in zip(debits.column("document_id").to_pylist(), debits.column("cents").to_pylist()):
        match = open_amounts.best_match(total)
        if match:
            out.append((document, ids[match[0]].tolist(), match[1]))
    columns = zip(*out) if out else [[]] * len(_MATCHES)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MATCHES)], schema=_MATCHES)


def debit_installment_matches(balances: DataFrame, debits: DataFrame) -> DataFrame:
    """``(document_id, supplier_id, amount, installment_ids, only_match)`` for each debit that has a match.

    ``balances`` are the settlement's installments, ``debits`` its debit rows of
    all kinds.  The match with the fewest installments is shown, then that with
    the smallest ids.  Debits are matched independently of each other.
    """
    totals = debits.where("supplier_id IS NOT NULL").groupBy("document_id", "supplier_id").agg((-F.sum("debit")).cast(AMOUNT).alias("amount"))
    totals = totals.where("amount > 0").withColumn("cents", (F.col("amount") * 100).cast("long"))
    # The debits are read several times.
    tables = WorkingTables(balances.sparkSession, "debit-matches")
    totals = tables.save(totals, "totals")
    parts = F.least(F.ceil(F.count("*") / TASK_DEBITS), F.lit(MOST_PARTS).cast("long"))
    largest = totals.groupBy("supplier_id").agg(F.max("cents").alias("largest"), parts.alias("parts"))
    same_amount = Window.partitionBy("supplier_id", "cents").orderBy("installment_id")
    candidates = (
        balances.where("open > 0")
        .select("supplier_id", "installment_id", (F.col("open") * 100).cast("long").alias("cents"))
        .join(largest, "supplier_id")
        .where("cents <= largest")
        .withColumn("_rank", F.row_number().over(same_amount))
        # One more than a match can use tells whether there is a rival.
        .where(F.col("_rank") <= MOST + 1)
        .select("supplier_id", "parts", "installment_id", "cents")
    )
    dealt = totals.join(largest, "supplier_id").withColumn("part", F.pmod(F.xxhash64("document_id"), "parts"))
    copied = candidates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    left = dealt.select("supplier_id", "part", "document_id", "cents").groupBy("supplier_id", "part")
    right = copied.select("supplier_id", "part", "installment_id", "cents").groupBy("supplier_id", "part")
    found = left.cogroup(right).applyInArrow(_match, _MATCHES_DDL)
    return totals.join(found, "document_id").select("document_id", "supplier_id", "amount", "installment_ids", "only_match")
