"""Ordered scans and dense keys against pandas, with one hot group spanning partitions."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.operators.sequence import ROWS_IN_A_TASK, dealt, dense_keys, neighbour, ordered_scan, overlapping_pairs

SCHEMA = T.StructType([T.StructField("g", T.LongType()), T.StructField("t", T.LongType()),
                       T.StructField("v", T.LongType())])


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = [(1, i, rng.randint(0, 9)) for i in range(3000)]            # one hot group
    rows += [(g, rng.randint(0, 10_000), rng.randint(0, 9)) for g in range(2, 400) for _ in range(rng.randint(1, 6))]
    rows = list({(g, t): (g, t, v) for g, t, v in rows}.values())       # (g, t) unique: a total order
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5), pd.DataFrame(rows, columns=["g", "t", "v"])


def test_scan_neighbours_and_sums(spark, skewed):
    df, pdf = skewed
    out = ordered_scan(df, ["g", "t"], carry=["g", "v"], running_sum={"cum": F.col("v")},
                       running_max={"mx": F.col("v")}, index="idx", start=10, num_partitions=7)
    got = (out.select("g", "t", "idx", "cum", "mx", neighbour("_prev", "v", ["g"]).alias("pv"),
                      neighbour("_next", "v", ["g"]).alias("nv")).toPandas()
           .sort_values(["g", "t"]).reset_index(drop=True))
    exp = pdf.sort_values(["g", "t"]).reset_index(drop=True)
    assert list(got.idx) == list(range(10, 10 + len(exp)))
    assert list(got.cum) == list(exp.v.cumsum())
    assert list(got.mx) == list(exp.v.cummax())
    pv = exp.groupby("g").v.shift(1)
    nv = exp.groupby("g").v.shift(-1)
    assert [None if pd.isna(x) else int(x) for x in got.pv] == [None if pd.isna(x) else int(x) for x in pv]
    assert [None if pd.isna(x) else int(x) for x in got.nv] == [None if pd.isna(x) else int(x) for x in nv]


def test_dense_keys(spark, skewed):
    df, pdf = skewed
    keyed = dense_keys(df, ["g", "t"], "k", start=1000, num_partitions=6).toPandas().sort_values(["g", "t"])
    assert list(keyed.k) == list(range(1001, 1001 + len(pdf)))


def test_overlapping_pairs_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        g = 1 if i < 300 else rng.randint(2, 30)
        s = rng.randint(0, 500)
        e = None if rng.random() < 0.05 else s + rng.randint(0, 40)
        rows.append((g, i, s, e))
    schema = "g long, id long, s long, e long"
    got = {tuple(r) for r in overlapping_pairs(spark.createDataFrame(rows, schema), "g", "id", "s", "e").collect()}
    big = 10 ** 9
    ne = [r for r in rows if r[3] is None or r[3] > r[2]]
    want = {(a[0], min(a[1], b[1]), max(a[1], b[1])) for a in ne for b in ne
            if a[0] == b[0] and a[1] < b[1] and a[2] < (b[3] if b[3] is not None else big)
            and b[2] < (a[3] if a[3] is not None else big)}
    assert got == want


def test_parts_grow_with_the_rows(spark, skewed):
    df, _ = skewed
    assert dealt(df, 100 * ROWS_IN_A_TASK, "g").rdd.getNumPartitions() == 100
    assert sorted(dealt(df, 100 * ROWS_IN_A_TASK, "g").collect()) == sorted(dealt(df, 1, "g").collect()) == sorted(df.collect())
