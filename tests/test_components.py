import random

from payables.functions.components import connected_components


def groups(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(spark, df).collect()}


def test_a_chain_of_thousands_is_one_group(spark):
    order = list(range(5000))
    random.Random(3).shuffle(order)
    found = groups(spark, list(zip(order, order[1:])))
    assert found == dict.fromkeys(range(5000), 0)


def test_stars_repeats_loops_and_missing_ends(spark):
    links = [(9, i) for i in range(10, 60)] + [(9, 10), (10, 9), (7, 7), (None, 3), (3, None), (61, 60), (60, 62)]
    found = groups(spark, links)
    assert found == {**dict.fromkeys(range(9, 60), 9), 60: 60, 61: 60, 62: 60}


def test_no_links(spark):
    assert groups(spark, []) == {}
