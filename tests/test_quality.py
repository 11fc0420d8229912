"""Data-quality reports and estimates, checked against exact plain-Python counts."""

import math

import pytest


def test_keys_of_names_are_never_broadcast(spark):
    from podium.operators.misspellings import one_character_apart

    records = spark.createDataFrame([(1, "Ana"), (2, "Anna")], "seq long, name string")
    plan = one_character_apart(records)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == 4


def test_characters_are_left_out_only_where_another_name_is_alike(spark):
    from podium.operators.misspellings import alike_parts

    names = spark.createDataFrame([(1, "anna berg"), (2, "anna borg"), (3, "xavier quint"), (4, "anna brg"),
                                   (5, ""), (6, "mia holt")], "id long, name string")
    found = {r.id: set(r.parts) for r in alike_parts(names).collect()}
    # the e or o lies in the last quarter; left out, it lies between the last two of "anna brg"
    assert found == {1: {3, 6, 7}, 2: {3, 6, 7}, 4: {2, 3}}
