"""Text labels: supplier display names, document labels, type labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, skipping NULL parts; NULL when nothing is left.

    This is the source database's ``||``: NULL parts vanish and an empty
    result is NULL.  Spark's ``concat`` would return NULL for any NULL part.
    """
    return F.nullif(F.concat_ws("", *cols), F.lit(""))


def supplier_display_name(
    gender: Column, surname1: Column, given1: Column, given2: Column, style: str = "source"
) -> Column:
    """Display name of a supplier's entity.

    Organisations (gender 0) show their legal name, ``surname1``, or
    ``given1`` when it is missing.  Everyone else, NULL and unknown genders
    included, shows ``surname1`` twice, then ``given1`` and ``given2``, run
    together: the repeated-surname form the source system prints.  The
    ``"spaced"`` style shows ``surname1 given1 given2`` instead.
    """
    organisation = F.coalesce(surname1, given1)
    if style == "spaced":
        person = F.nullif(F.concat_ws(" ", surname1, given1, given2), F.lit(""))
    else:
        person = concat_skip_nulls(surname1, surname1, given1, given2)
    return F.when(gender == 0, organisation).otherwise(person)


def document_label(series: Column, number: Column) -> Column:
    """Series followed by the number in digits; a missing number prints as 0."""
    return F.concat_ws("", series, F.coalesce(number, F.lit(0)).cast("string"))


def doc_type_label(doc_type_id: Column, doc_type_name: Column) -> Column:
    """``<id>-<name>``, leaving the name out when it is NULL."""
    return F.concat_ws("", doc_type_id.cast("string"), F.lit("-"), doc_type_name)


def normalised_name(name: Column) -> Column:
    """Trim, collapse inner white space to one space, and upper-case."""
    return F.upper(F.trim(F.regexp_replace(name, r"\s+", " ")))
