"""Reporting context: the company, its journals and its suppliers.

All four frames here are keyed so that later steps join them on equality
(company id, journal id, supplier id); the one-row company context is
joined on ``company_id`` rather than cross-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.dates import ts_lit
from payables.functions.text import supplier_display_name
from payables.params import Params, Scope
from payables.sources.tables import Tables


def company_context(t: Tables, company_id: int | None = None) -> DataFrame:
    """Currencies, country and exchange-difference type of each company.

    A company appears only when its city names a city whose department names
    a department; ``fx_doc_type_id`` is 0 when it has no configuration or a
    NULL one.  All inputs are fixed-size reference tables, so the result is
    small and broadcast wherever it is joined.
    """
    companies = t.companies
    if company_id is not None:
        companies = companies.where(F.col("company_id") == F.lit(company_id))
    return (
        companies.join(F.broadcast(t.cities), "city_id")
        .join(F.broadcast(t.departments), "department_id")
        .join(F.broadcast(t.ap_config), "company_id", "left")
        .select(
            "company_id",
            "local_currency_id",
            "foreign_currency_id",
            "country_id",
            F.coalesce("fx_doc_type_id", F.lit(0).cast("bigint")).alias("fx_doc_type_id"),
        )
    )


def journals_as_of(t: Tables, p: Params, company_id: int | None = None) -> DataFrame:
    """Journal entries of one company dated up to the cutoff, time of day included.

    With ``company_id=None`` every company's journals are kept, to be
    matched on both journal and company.
    """
    journals = t.journals.where(F.col("journal_date") <= ts_lit(p.as_of))
    if company_id is not None:
        journals = journals.where(F.col("company_id") == F.lit(company_id))
    return journals.select("journal_id", "company_id", "journal_date")


def supplier_names(t: Tables, name_style: str = "source") -> DataFrame:
    """Suppliers whose entity exists, with display name and country."""
    entities = t.entities.select(
        "entity_id",
        supplier_display_name(
            F.col("gender"), F.col("surname1"), F.col("given1"), F.col("given2"), name_style
        ).alias("supplier_name"),
    )
    return t.suppliers.join(entities, "entity_id").select("supplier_id", "supplier_name", "country_id")


def scope_predicate(scope: Scope, supplier_country: str = "supplier_country_id", company_country: str = "company_country_id"):
    """Supplier scope test, comparing the supplier's country with the company's."""
    if scope == Scope.ALL:
        return F.lit(True)
    if scope == Scope.LOCAL:
        return F.col(supplier_country) == F.col(company_country)
    return F.col(supplier_country) != F.col(company_country)


def supplier_scope(t: Tables, company_id: int = 100) -> DataFrame:
    """Classify suppliers as local, foreign or none relative to a company's country.

    ``none`` (no country) suppliers appear only in reports over all
    suppliers.  The company's country is attached by an equality join on
    a constant company id column, so no cross product is formed.
    """
    ctx = company_context(t, company_id).select(
        "company_id", F.col("country_id").alias("company_country_id")
    )
    names = supplier_names(t).withColumn("company_id", F.lit(company_id).cast("bigint"))
    return names.join(F.broadcast(ctx), "company_id", "left").select(
        "supplier_id",
        F.when(F.col("country_id").isNull(), "none")
        .when(F.col("country_id") == F.col("company_country_id"), "local")
        .otherwise("foreign")
        .alias("scope"),
    )
