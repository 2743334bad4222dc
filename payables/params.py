"""Report parameters, validated once on the driver.

A report is defined by nine values: company, cutoff, supplier scope,
currency, date basis, and two optional id lists (document types and
suppliers), each with an include flag.  ``Params`` freezes and checks them;
the operators only read its fields and turn them into literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Scope(IntEnum):
    """Which suppliers a report covers, relative to the company's country."""

    ALL = 0
    LOCAL = 1
    FOREIGN = 2


class Currency(IntEnum):
    """Currency in which amounts are reported."""

    LOCAL = 0
    FOREIGN = 1


class DateBasis(IntEnum):
    """Which date selects a document for the cutoff and is shown for it."""

    DOCUMENT = 0
    OPERATION = 1
    JOURNAL = 2


@dataclass(frozen=True)
class IdFilter:
    """A resolved id-list filter: keep everything, nothing, or an id set.

    ``mode`` is one of ``"all"``, ``"none"``, ``"include"`` or ``"exclude"``.
    Resolving the list once on the driver lets the predicate become an
    ``IN`` list that Spark pushes into the Parquet scan.
    """

    mode: str = "all"
    ids: frozenset[int] = field(default_factory=frozenset)

    @classmethod
    def everything(cls) -> IdFilter:
        return cls("all")

    @classmethod
    def include(cls, ids) -> IdFilter:
        return cls("include", frozenset(int(i) for i in ids))

    @classmethod
    def exclude(cls, ids) -> IdFilter:
        return cls("exclude", frozenset(int(i) for i in ids))

    @classmethod
    def from_csv(cls, text: str | None, flag: int | None) -> IdFilter:
        """Resolve the comma-wrapped list rule of the source reports.

        A row is kept when the 1-based position of ``,<id>,`` in ``text``
        equals ``flag`` (the position is 0 when absent).  Consequences: flag
        0 excludes every listed id; flag 1 keeps only the id found at
        position 1; a NULL or empty list keeps everything; a NULL flag with a
        list keeps nothing; ids not wrapped in commas never match.
        """
        if text is None or text == "":
            return cls.everything()
        if flag is None:
            return cls("none")
        flag = int(flag)
        first_position: dict[int, int] = {}
        for start, char in enumerate(text):
            if char != ",":
                continue
            end = text.find(",", start + 1)
            if end < 0:
                break
            token = text[start + 1 : end]
            if _is_canonical_int(token):
                first_position.setdefault(int(token), start + 1)
        if flag == 0:
            return cls.exclude(first_position)
        return cls.include(i for i, pos in first_position.items() if pos == flag)

    def predicate(self, column: Column | str) -> Column:
        """Boolean column telling whether each id passes the filter."""
        col = F.col(column) if isinstance(column, str) else column
        if self.mode == "all":
            return F.lit(True)
        if self.mode == "none":
            return F.lit(False)
        ids = sorted(self.ids)
        if self.mode == "include":
            return col.isin(ids) if ids else F.lit(False)
        return ~col.isin(ids) if ids else F.lit(True)

    @property
    def is_everything(self) -> bool:
        return self.mode == "all"


def _is_canonical_int(token: str) -> bool:
    """True when ``token`` is exactly how an integer id prints as text."""
    try:
        return str(int(token)) == token
    except ValueError:
        return False


def parse_cutoff(value) -> dt.datetime:
    """Turn a cutoff given as a date, datetime or text into midnight.

    Text may be ``dd/mm/yyyy`` (the reporting form) or ISO ``yyyy-mm-dd``.
    Impossible dates such as ``31/02/2024`` raise ``ValueError``.
    """
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        text = value.strip()
        for fmt in ("%d/%m/%Y", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    raise ValueError(f"cutoff must be a date or dd/mm/yyyy text, got {value!r}")


def _enum(kind, value, name):
    try:
        return kind(int(value))
    except (TypeError, ValueError):
        valid = ", ".join(f"{m.value} {m.name.lower()}" for m in kind)
        raise ValueError(f"{name} must be one of {valid}; got {value!r}") from None


@dataclass(frozen=True)
class Params:
    """The nine report parameters, plus two presets of the posted variant.

    ``journal_company_id`` names the company whose journals are consulted
    (the report company when None).  ``shown_basis`` picks the date that is
    displayed when it must differ from the one that selects documents.
    ``name_style`` is ``"source"`` (the repeated-surname form) or
    ``"spaced"`` (surname and given names separated by spaces).
    """

    company_id: int = 100
    as_of: dt.datetime = dt.datetime(2024, 6, 30)
    scope: Scope = Scope.ALL
    currency: Currency = Currency.LOCAL
    date_basis: DateBasis = DateBasis.DOCUMENT
    doc_types: IdFilter = field(default_factory=IdFilter.everything)
    suppliers: IdFilter = field(default_factory=IdFilter.everything)
    journal_company_id: int | None = None
    shown_basis: DateBasis | None = None
    name_style: str = "source"

    def __post_init__(self):
        object.__setattr__(self, "as_of", parse_cutoff(self.as_of))
        object.__setattr__(self, "scope", _enum(Scope, self.scope, "scope"))
        object.__setattr__(self, "currency", _enum(Currency, self.currency, "currency"))
        object.__setattr__(
            self, "date_basis", _enum(DateBasis, self.date_basis, "date basis")
        )
        if self.shown_basis is not None:
            object.__setattr__(
                self, "shown_basis", _enum(DateBasis, self.shown_basis, "shown basis")
            )
        if self.name_style not in ("source", "spaced"):
            raise ValueError(f"name_style must be 'source' or 'spaced', got {self.name_style!r}")
        if not isinstance(self.doc_types, IdFilter) or not isinstance(self.suppliers, IdFilter):
            raise ValueError("doc_types and suppliers must be IdFilter values")
        object.__setattr__(self, "company_id", int(self.company_id))

    @classmethod
    def from_report(
        cls,
        company,
        cutoff,
        scope=0,
        currency=0,
        date_basis=0,
        include_doc_types=None,
        doc_type_list=None,
        include_suppliers=None,
        supplier_list=None,
    ) -> Params:
        """Build parameters from the nine values a report caller passes."""
        return cls(
            company_id=company,
            as_of=cutoff,
            scope=scope,
            currency=currency,
            date_basis=date_basis,
            doc_types=IdFilter.from_csv(doc_type_list, include_doc_types),
            suppliers=IdFilter.from_csv(supplier_list, include_suppliers),
        )

    @property
    def journals_company(self) -> int:
        return self.company_id if self.journal_company_id is None else self.journal_company_id

    @property
    def shown(self) -> DateBasis:
        return self.date_basis if self.shown_basis is None else self.shown_basis

    @property
    def needs_journals(self) -> bool:
        return DateBasis.JOURNAL in (self.date_basis, self.shown)

    def with_(self, **changes) -> Params:
        return replace(self, **changes)

    def posted(self, journal_company_id: int = 100) -> Params:
        """The posted variant: local amounts, journal date shown, fixed journal company."""
        return replace(
            self,
            currency=Currency.LOCAL,
            shown_basis=DateBasis.JOURNAL,
            journal_company_id=journal_company_id,
        )
