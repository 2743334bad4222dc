"""Physical plan checks: built-in expressions only, pushed-down filters, no cross products."""

import pytest

from payables.params import DateBasis, Params
from payables.plans import catalog
from payables.plans.reports import aging_report
from payables.sources import ingest
from payables.sources.tables import REFERENCE_TABLES, load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def test_report_runs_without_python_or_cartesian_products(t):
    plan = plan_text(aging_report(t, Params()))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_filters_reach_the_scan(t):
    plan = plan_text(aging_report(t, Params()))
    assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,100)" in plan


def test_journals_are_read_only_when_needed(t):
    assert "journal_date" not in plan_text(aging_report(t, Params()))
    assert "journal_date" in plan_text(aging_report(t, Params(date_basis=DateBasis.JOURNAL)))


def test_month_end_totals_do_not_shuffle_labels_to_add_up_groups(spark, data_root):
    plan = catalog.dpo_monthly(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("supplier_name" in line for line in windows)


def test_payable_days_read_the_written_charges(spark, data_root):
    files = catalog.dpo_monthly(spark, f"{data_root}/sf0.001").inputFiles()
    assert any("payments" in file for file in files) and not any("installments.parquet" in file for file in files)


def test_ranking_reads_the_written_summary(spark, data_root):
    ranked = catalog.supplier_overdue_rank(spark, f"{data_root}/sf0.001")
    assert ranked.inputFiles() and not any("sf0.001" in file for file in ranked.inputFiles())


def test_amount_shifts_read_the_written_counts(spark, data_root):
    shifts = catalog.supplier_amount_shifts(spark, f"{data_root}/sf0.001")
    assert shifts.inputFiles() and not any("sf0.001" in file for file in shifts.inputFiles())


def test_late_payment_scores_read_the_written_features(spark, data_root):
    scores = catalog.late_payment_risk(spark, f"{data_root}/sf0.001")
    assert scores.inputFiles() and not any("sf0.001" in file for file in scores.inputFiles())


def test_orphans_are_looked_up_in_a_given_number_of_partitions(t):
    plan = plan_text(ingest.orphan_rows(t))
    assert plan.count("REPARTITION_BY_NUM") == sum(r[2] not in REFERENCE_TABLES for r in ingest.REFERENCES)


def test_roll_rates_follow_installments_in_a_given_number_of_partitions(spark, data_root):
    assert "REPARTITION_BY_NUM" in plan_text(catalog.aging_roll_rates(spark, f"{data_root}/sf0.001"))
