"""Joins whose keys may be very unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables

#: Parts into which the rows of one key are dealt.
KEY_PARTS = 8


def join_dealt(rows: DataFrame, values: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``values``, which has one row per key, to ``rows``, of which one key may have very many.

    The rows of a key are dealt by a hash of ``spread_by``, and each value is
    sent to every part.  The part number in the join key also keeps Spark from
    reusing the layout of an earlier grouping by the same keys, so that adaptive
    execution can split what is still too large.  Rows with a NULL key match none.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(KEY_PARTS)).cast("int"))
    return dealt.join(values.withColumn("_part", part), [*keys, "_part"], how).drop("_part")


#: Keys up to which :func:`without_keys` sends a list to every task.
LISTED_KEYS = 2_000_000


def without_keys(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``unwanted``; rows with a NULL key stay.

    The unwanted keys are written and counted first, so that what finds them
    runs once.  Up to :data:`LISTED_KEYS` they go to every task and wide rows
    stay where they are; beyond it both sides are shuffled.
    """
    listed = unwanted.select(key).where(F.col(key).isNotNull()).distinct()
    listed = WorkingTables(rows.sparkSession, "unwanted").save(listed, "keys")
    if listed.count() <= LISTED_KEYS:
        listed = F.broadcast(listed)
    return rows.join(listed, key, "left_anti").select(rows.columns)
