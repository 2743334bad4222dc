import datetime as dt

import pytest
from pyspark.sql import functions as F

from payables.params import IdFilter, Params


@pytest.mark.parametrize(
    "text, flag, ids, kept",
    [
        ("3,7", 0, [3, 7, 9], [3, 7, 9]),
        (",3,7,", 3, [3, 7, 9], [7]),
        (",3,7,", 1, [3, 7, 9], [3]),
        (",3,7,", 0, [3, 7, 9], [9]),
        (",3,", None, [3, 7], []),
        ("", 1, [3, 7], [3, 7]),
        (None, 0, [3, 7], [3, 7]),
        (",101,120,", 1, [101, 120, 5], [101]),
        (",007,", 0, [7], [7]),
    ],
)
def test_id_list_rule(spark, text, flag, ids, kept):
    f = IdFilter.from_csv(text, flag)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    assert sorted(r.id for r in df.where(f.predicate("id")).collect()) == sorted(kept)


def test_params_reject_unknown_values():
    with pytest.raises(ValueError):
        Params(scope=3)
    with pytest.raises(ValueError):
        Params(currency=2)
    with pytest.raises(ValueError):
        Params(date_basis=5)
    with pytest.raises(ValueError):
        Params(as_of="31/02/2024")


def test_params_from_report_values():
    p = Params.from_report(100, "30/06/2024", 1, 0, 2, 1, ",6,", 0, ",9,")
    assert p.as_of == dt.datetime(2024, 6, 30)
    assert p.doc_types == IdFilter.include([6])
    assert p.suppliers == IdFilter.exclude([9])


def test_rounding_is_half_away_from_zero(spark):
    from payables.functions.money import converted

    df = spark.createDataFrame([("0.35", "0.1"), ("-0.35", "0.1")], "g string, f string")
    out = df.select(converted(F.col("g").cast("decimal(16,2)"), F.col("f").cast("decimal(21,12)")).alias("a"))
    assert [str(r.a) for r in out.collect()] == ["0.04", "-0.04"]
