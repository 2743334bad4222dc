"""The ledger: charge installments and payment lines stacked in one frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payables.operators.movements import LEDGER_COLUMNS, charge_movements, payment_movements
from payables.params import Params
from payables.sources.tables import Tables


def ledger(t: Tables, p: Params, companies: DataFrame | None = None, keep_company: bool = False) -> DataFrame:
    """The 14-column ledger of one company (or of every company in ``companies``).

    Kind ``'C'`` rows are installments with their value; kind ``'A'`` rows
    are payment lines with the paid amount, not negated.
    """
    cols = (["company_id"] if keep_company else []) + LEDGER_COLUMNS
    return charge_movements(t, p, companies).select(*cols).unionByName(
        payment_movements(t, p, companies).select(*cols)
    )


def ordered_ledger(df: DataFrame) -> DataFrame:
    """Each installment followed by its payments, newest first.

    Sort: installment id ascending with NULLs last, charges before payments,
    then effective date descending with NULLs first.
    """
    return df.orderBy(
        F.col("installment_id").asc_nulls_last(),
        F.col("kind").desc(),
        F.col("effective_date").desc_nulls_first(),
    )


def ledger_view(spark: SparkSession, t: Tables, p: Params, name: str = "ap_ledger") -> str:
    """Register the ledger as a temporary view and return its name.

    SQL over the view keeps Catalyst's optimisations: a ``WHERE kind = 'C'``
    removes the payment branch of the union before anything is read.
    """
    ledger(t, p).createOrReplaceTempView(name)
    return name


def ledger_charges_sql(spark: SparkSession, view: str) -> DataFrame:
    """The charge rows of a registered ledger view, selected through SQL."""
    return spark.sql(f"SELECT * FROM {view} WHERE kind = 'C'")
