"""Accounts-payable ledger and aging analytics on Spark DataFrames.

The package turns twelve raw payables tables (companies, suppliers, charges,
installments, payments, payment lines, journals and their reference data)
into a point-in-time ledger, matches payments to installments, and produces
an aging report that splits each open document into overdue and upcoming
30-day buckets.  Every step is a lazy DataFrame transformation built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and chooses join strategies.
"""

from payables.params import Currency, DateBasis, IdFilter, Params, Scope
from payables.sources.tables import Tables, load_tables

__all__ = [
    "Currency",
    "DateBasis",
    "IdFilter",
    "Params",
    "Scope",
    "Tables",
    "load_tables",
]
