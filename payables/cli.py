"""Command-line entry points.

    python -m payables.cli aging-report --tables DIR --out DIR --company 100 --cutoff 30/06/2024 \
        [--scope 0] [--currency 0] [--date-basis 0] [--include-doc-types N --doc-types LIST] \
        [--include-suppliers N --suppliers LIST] [--posted]
    python -m payables.cli ledger ...same parameters...
    python -m payables.cli all-companies --tables DIR --out DIR --cutoff 30/06/2024
    python -m payables.cli run QUERY --tables DIR --out DIR

Reports are written under ``<out>/company_id=<id>/as_of=<date>/``;
rerunning the same company and cutoff replaces that folder only.
"""

from __future__ import annotations

import argparse


from payables.operators.ledger import ledger
from payables.params import Params
from payables.plans import catalog
from payables.plans.reports import aging_report, aging_report_all_companies, write_report
from payables.session import build_session
from payables.sources.tables import load_tables


def _optional_int(text):
    return None if text is None or text == "" else int(text)


def _report_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--company", type=int, default=100)
    parser.add_argument("--cutoff", required=True, help="dd/mm/yyyy or yyyy-mm-dd")
    parser.add_argument("--scope", default="0", help="0 all, 1 local, 2 foreign suppliers")
    parser.add_argument("--currency", default="0", help="0 local, 1 foreign")
    parser.add_argument("--date-basis", default="0", help="0 document, 1 operation, 2 journal")
    parser.add_argument("--include-doc-types", default=None)
    parser.add_argument("--doc-types", default=None, help="comma-wrapped id list, e.g. ,1,5,")
    parser.add_argument("--include-suppliers", default=None)
    parser.add_argument("--suppliers", default=None, help="comma-wrapped id list")


def _params(args) -> Params:
    return Params.from_report(
        args.company,
        args.cutoff,
        args.scope,
        args.currency,
        args.date_basis,
        _optional_int(args.include_doc_types),
        args.doc_types,
        _optional_int(args.include_suppliers),
        args.suppliers,
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="payables")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("aging-report", help="aging report of one company at a cutoff")
    _report_args(report)
    report.add_argument("--posted", action="store_true", help="posted variant: journal date shown, local amounts")
    _report_args(sub.add_parser("ledger", help="ledger of one company at a cutoff"))
    every = sub.add_parser("all-companies", help="aging report of every company")
    every.add_argument("--tables", required=True)
    every.add_argument("--out", required=True)
    every.add_argument("--cutoff", required=True)
    run = sub.add_parser("run", help="run a catalog query by name and write it as Parquet")
    run.add_argument("query")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        getattr(catalog, args.query)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return
    t = load_tables(spark, args.tables)
    if args.command == "all-companies":
        p = Params(as_of=args.cutoff)
        df = aging_report_all_companies(t, p)
        write_report(df, args.out, p.as_of)
        return
    p = _params(args)
    if args.command == "ledger":
        df = ledger(t, p)
    else:
        p = p.posted() if args.posted else p
        df = aging_report(t, p)
    write_report(df, args.out, p.as_of, p.company_id)


if __name__ == "__main__":
    main()
