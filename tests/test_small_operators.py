import numpy as np
import pandas as pd
import pytest

from tablewright.operators.clean import impute_group_mean
from tablewright.operators.encode import count_encode, ordinal_encode
from tablewright.operators.order import random_rows, run_id


def test_count_and_ordinal_encode(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None)], "id int, c string")
    got = {r["id"]: r["n"] for r in count_encode(df, "c", "n").collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: 0}
    other = spark.createDataFrame([(9, "z")], "id int, c string")
    assert count_encode(other, "c", "n", fitted_on=df).first()["n"] == 0
    known = df.where("c is not null")
    assert {r["id"]: r["o"] for r in ordinal_encode(known, "c", ["b", "a"], "o").collect()} == {1: 1, 2: 0, 3: 1}
    with pytest.raises(Exception, match="unknown category"):
        ordinal_encode(df, "c", ["a", "b"], "o").collect()


def test_impute_group_mean_and_run_id(spark):
    df = spark.createDataFrame([("s", 1, 10.0, "a"), ("s", 2, None, "a"), ("s", 3, 20.0, "b"), ("s", 4, None, "a"),
                                ("t", 1, None, "a")], "g string, t int, v double, m string")
    got = {(r["g"], r["t"]): r["v"] for r in impute_group_mean(df, "v", ["g"]).collect()}
    assert got == {("s", 1): 10.0, ("s", 2): 15.0, ("s", 3): 20.0, ("s", 4): 15.0, ("t", 1): None}
    runs = {(r["g"], r["t"]): r["run"] for r in run_id(df, "m", ["g"], ["t"]).collect()}
    assert runs == {("s", 1): 1, ("s", 2): 1, ("s", 3): 2, ("s", 4): 3, ("t", 1): 1}


def test_random_rows(spark):
    table = spark.createDataFrame([(i % 50, f"t{i % 50}") for i in range(80)], "id int, t string")
    draw = lambda df, n, seed: sorted(map(tuple, random_rows(df, "id", n, seed).collect()))
    first = draw(table, 7, 1)
    assert len({i for i, _ in first}) == len(first) == 7 and first == draw(table.repartition(9).orderBy("t"), 7, 1) != draw(table, 7, 2)
    assert len(draw(table, 99, 1)) == 50
    often = [i for seed in range(40) for i, _ in draw(table, 10, seed)]
    assert {*often} == {*range(50)}
