"""Fixed schemas of the twelve source tables and the ``Tables`` bundle.

Each table is read from ``<location>/<name>.parquet`` with its declared
schema.  Loading normalises text (``''`` becomes NULL, as in the source
system) and merges exact repeated rows of the tables whose first column can
repeat.  Everything stays lazy: nothing is read until an action runs, and
Spark prunes unused columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(10, 6)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("company_id", LONG),
        ("local_currency_id", LONG),
        ("foreign_currency_id", LONG),
        ("city_id", LONG),
    ),
    "cities": _schema(("city_id", LONG), ("department_id", LONG)),
    "departments": _schema(("department_id", LONG), ("country_id", LONG)),
    "ap_config": _schema(("company_id", LONG), ("fx_doc_type_id", LONG)),
    "doc_types": _schema(("doc_type_id", LONG), ("doc_type_name", STR)),
    "suppliers": _schema(("supplier_id", LONG), ("entity_id", LONG), ("country_id", LONG)),
    "entities": _schema(
        ("entity_id", LONG),
        ("gender", INT),
        ("surname1", STR),
        ("given1", STR),
        ("given2", STR),
    ),
    "charges": _schema(
        ("charge_id", LONG),
        ("company_id", LONG),
        ("supplier_id", LONG),
        ("doc_type_id", LONG),
        ("currency_id", LONG),
        ("series", STR),
        ("number", LONG),
        ("warehouse_receipt", STR),
        ("doc_date", TS),
        ("created_at", TS),
        ("journal_id", LONG),
        ("exchange_rate", RATE),
        ("foreign_rate", RATE),
    ),
    "installments": _schema(
        ("installment_id", LONG),
        ("charge_id", LONG),
        ("installment_no", INT),
        ("due_date", TS),
        ("principal", MONEY),
        ("vat", MONEY),
    ),
    "payments": _schema(
        ("payment_id", LONG),
        ("company_id", LONG),
        ("supplier_id", LONG),
        ("doc_type_id", LONG),
        ("currency_id", LONG),
        ("series", STR),
        ("number", LONG),
        ("doc_date", TS),
        ("created_at", TS),
        ("journal_id", LONG),
        ("applied", INT),
        ("voided", INT),
    ),
    "payment_lines": _schema(
        ("line_id", LONG),
        ("payment_id", LONG),
        ("installment_id", LONG),
        ("paid_local", MONEY),
        ("paid_foreign", MONEY),
    ),
    "journals": _schema(("journal_id", LONG), ("company_id", LONG), ("journal_date", TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables whose first column may repeat; repeated keys are exact copies of one row.
REPEATING_TABLES: frozenset[str] = frozenset({"entities", "installments", "payment_lines", "journals"})

# Fixed-size reference tables: small enough to broadcast whatever the data volume.
REFERENCE_TABLES: frozenset[str] = frozenset(
    {"companies", "cities", "departments", "ap_config", "doc_types"}
)


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the table's fixed schema."""


def key_column(name: str) -> str:
    return SCHEMAS[name].fields[0].name


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Fail when the stored schema differs from the fixed one (footer read only)."""
    found = spark.read.parquet(table_path(location, name)).schema
    want = SCHEMAS[name]
    got = [(f.name, f.dataType) for f in found.fields]
    expected = [(f.name, f.dataType) for f in want.fields]
    if got != expected:
        raise SchemaMismatch(
            f"table {name}: expected columns {[(n, t.simpleString()) for n, t in expected]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )


def read_raw(spark: SparkSession, location: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table as stored, with its fixed schema and no cleaning."""
    if validate:
        check_schema(spark, location, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn ``''`` into NULL in every text column (the source treats them alike)."""
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def clean(name: str, df: DataFrame) -> DataFrame:
    """Normalise text and merge repeated rows of one source table.

    Repeats share their first column, so de-duplicating on that key alone is
    exact and lets Spark combine map-side before the shuffle.
    """
    df = blank_to_null(df)
    if name in REPEATING_TABLES:
        df = df.dropDuplicates([key_column(name)])
    return df


@dataclass(frozen=True)
class Tables:
    """The twelve cleaned source tables of one data location."""

    companies: DataFrame
    cities: DataFrame
    departments: DataFrame
    ap_config: DataFrame
    doc_types: DataFrame
    suppliers: DataFrame
    entities: DataFrame
    charges: DataFrame
    installments: DataFrame
    payments: DataFrame
    payment_lines: DataFrame
    journals: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_tables(spark: SparkSession, location: str, validate: bool = True) -> Tables:
    """Read and clean all twelve tables under ``location``."""
    return Tables(**{name: clean(name, read_raw(spark, location, name, validate)) for name in TABLE_NAMES})


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build a bundle from in-memory DataFrames (already typed), cleaning them."""
    return Tables(**{name: clean(name, frames[name].select(*SCHEMAS[name].fieldNames())) for name in TABLE_NAMES})
