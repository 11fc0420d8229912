"""Places in an order over a whole table."""

import pytest
from pyspark.sql import functions as F

from podium.operators.ranking import numbered


def test_numbers_follow_the_order(spark):
    rows = (spark.range(5000).withColumn("score", F.expr("id * 7919 % 13"))
            .withColumn("at", F.lit("kept")).repartition(11))
    found = numbered(rows, F.desc("score"), F.asc("id"), name="rank").collect()
    order = sorted(found, key=lambda r: (-r.score, r.id))
    assert [r["rank"] for r in order] == list(range(1, 5001))
    assert {r["at"] for r in found} == {"kept"}


def test_nulls_ties_and_empty_tables(spark):
    rows = spark.createDataFrame([(None,), (2,), (2,), (None,), (1,)], "n long")
    found = numbered(rows, F.asc_nulls_first("n")).orderBy("place").collect()
    assert [tuple(r) for r in found] == [(None, 1), (None, 2), (1, 3), (2, 4), (2, 5)]
    assert numbered(rows.limit(0), "n").collect() == []
    with pytest.raises(ValueError):
        numbered(rows, "n", name="n")
