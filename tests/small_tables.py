"""Payables tables from a few rows that a test states; everything not stated is NULL or empty."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from payables.sources.tables import SCHEMAS, tables_from_frames


def _typed(value, kind):
    if value is None:
        return None
    if isinstance(kind, T.DecimalType):
        return Decimal(str(value))
    if isinstance(kind, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def small_tables(spark, **rows):
    """``small_tables(spark, charges=[{"charge_id": 1, ...}])``; dates are ISO texts, money any number."""
    frames = {
        name: spark.createDataFrame([tuple(_typed(row.get(f.name), f.dataType) for f in schema) for row in rows.get(name, [])], schema)
        for name, schema in SCHEMAS.items()
    }
    return tables_from_frames(frames)
