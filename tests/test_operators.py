"""Skew-safe operators equal their plain single-pass versions, hot groups and NULL keys included."""

import random

import pytest

from conftest import rows_of, same_bag
from encore.operators.dedup import one_row_per_key
from encore.operators.joins import left_join, measured_bytes


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rng.randint(0, 40)}")
        rows.append((g, rng.randint(0, 5000), rng.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "g string, t long, v string")


def test_salted_left_join_equals_plain_join(spark, skewed):
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("g1", 3), (None, 4), ("g2", 5)], "rg string, payload int"
    )
    salted = left_join(skewed, right, [("g", "rg")], broadcast=False, salt_buckets=8, hot_share=0.05)
    plain = skewed.join(right, skewed.g == right.rg, "left")
    assert same_bag(rows_of(salted), rows_of(plain))
    assert rows_of(left_join(skewed, right, [("g", "rg")])) and same_bag(
        rows_of(left_join(skewed, right, [("g", "rg")])), rows_of(plain))


def test_measured_bytes_grows_with_text(spark):
    a = spark.createDataFrame([("x",)], "s string")
    b = spark.createDataFrame([("x" * 1000,)], "s string")
    assert measured_bytes(b) - measured_bytes(a) == 999


def test_one_row_per_key_order(spark):
    df = spark.createDataFrame(
        [("u", 5, "old"), ("u", 9, "new"), ("u", None, "none"), (None, 1, "n1"), (None, 2, "n2")],
        "k string, ts long, v string",
    )
    got = dict((r["k"], r["v"]) for r in one_row_per_key(df, ["k"], latest_first=["ts"]).collect())
    assert got == {"u": "new", None: "n2"}
    got = dict((r["k"], r["v"]) for r in one_row_per_key(df, ["k"]).collect())
    assert got == {"u": "old", None: "n1"}
