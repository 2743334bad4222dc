import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payables.functions.windows import descending_rank, running_total

ROWS = 3_000_000


@pytest.fixture(params=[True, False])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_rank_matches_a_plain_window(spark, exchange_reuse):
    value = F.when(F.col("id") % 1001 == 0, None).otherwise(F.pmod(F.xxhash64("id"), F.lit(900_000))).cast("decimal(18,2)")
    rows = spark.range(ROWS, numPartitions=8).select("id", value.alias("v"))
    order = Window.orderBy(F.col("v").desc_nulls_last())
    plain = rows.select("id", F.rank().over(order).alias("r0"), F.sum("v").over(order).alias("s0"))
    both = descending_rank(rows, "v", "r", "s").join(plain, "id")
    assert both.agg(F.count("*"), F.sum((F.col("r") != F.col("r0")).cast("int")), F.sum((F.col("s") != F.col("s0")).cast("int"))).first()[:] == (ROWS, 0, 0)


def test_running_total_matches_a_plain_window(spark, exchange_reuse):
    rows = spark.range(ROWS, numPartitions=8).select(
        "id",
        F.when(F.col("id") % 3 > 0, F.lit(1)).when(F.col("id") % 5 > 0, F.col("id") % 50).alias("k"),
        F.when(F.col("id") % 997 > 0, F.pmod(F.xxhash64("id"), F.lit(80_000))).alias("day"),
        (F.col("id") % 100 - 40).cast("decimal(18,2)").alias("v"),
    )
    order = [F.col("day").asc_nulls_first()]
    plain = rows.select("id", F.sum("v").over(Window.partitionBy("k").orderBy(*order)).alias("t0"))
    both = running_total(rows, ["k"], order, "v", "t", F.floor(F.col("day") / 1000)).join(plain, "id")
    assert both.agg(F.count("*"), F.sum((F.col("t") != F.col("t0")).cast("int"))).first()[:] == (ROWS, 0)
