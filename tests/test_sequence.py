"""Ordered scans checked against straightforward pandas versions.

Few rows, many ranges and tiny Arrow batches force every boundary case:
keys spanning ranges and batches, ranges holding a single key, nulls.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from verdant.operators.sequence import global_position, range_sorted, with_ewma, with_forward_fill, with_previous


@pytest.fixture()
def small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Key 1 is hot: about half of all rows.
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 9)
        value = None if rnd.random() < 0.2 else round(rnd.uniform(0, 100), 3)
        rows.append((i, key, rnd.randint(0, 50), value))
    return rows


def test_previous_matches_pandas(spark, small_batches):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v double")
    got = (
        with_previous(df, "k", ["t", "id"], ["v", "id"], num_partitions=7)
        .select("id", "prev_v", "prev_id").toPandas().set_index("id").sort_index()
    )
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    pdf["prev_id"] = pdf.groupby("k")["id"].shift(1)
    want = pdf.set_index("id").sort_index()
    pd.testing.assert_series_equal(got["prev_v"], want["prev_v"], check_names=False)
    assert got["prev_id"].fillna(-1).astype(int).tolist() == want["prev_id"].fillna(-1).astype(int).tolist()


def test_forward_fill_matches_pandas(spark, small_batches):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "id long, k long, t long, v double")
    got = (
        with_forward_fill(df, "k", ["t", "id"], ["v"], num_partitions=9)
        .select("id", "last_v").toPandas().set_index("id").sort_index()
    )
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["last_v"] = pdf.groupby("k")["v"].ffill()
    want = pdf.set_index("id").sort_index()
    pd.testing.assert_series_equal(got["last_v"], want["last_v"], check_names=False)


@pytest.mark.parametrize("alpha", [0.3, 0.0, 1.0, 0.97])
def test_ewma_matches_recurrence(spark, small_batches, alpha):
    rows = [r for r in _rows(seed=11, n=400) if r[3] is not None]
    df = spark.createDataFrame(rows, "id long, k long, t long, v double")
    got = (
        with_ewma(df, "k", ["t", "id"], "v", alpha, num_partitions=11)
        .select("id", "smoothed").toPandas().set_index("id").sort_index()["smoothed"]
    )
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    want = {}
    for _, grp in pdf.groupby("k"):
        s = None
        for rid, v in zip(grp["id"], grp["v"]):
            s = v if s is None else alpha * v + (1 - alpha) * s
            want[rid] = s
    want = pd.Series(want).sort_index()
    np.testing.assert_allclose(got.values, want.values, rtol=1e-9, atol=1e-9)


def test_global_position_is_dense(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "id long, k long, t long, v double")
    got = global_position(df, [F.col("t").asc(), F.col("id").asc()], num_partitions=6).toPandas()
    got = got.sort_values("position")
    assert got["position"].tolist() == list(range(1, len(rows) + 1))
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["t", "id"])
    assert got["id"].tolist() == pdf["id"].tolist()


def test_hot_key_is_spread_over_ranges(spark):
    # Every row shares one key: a per-key window would put them all in one task.
    df = spark.range(0, 20000).select(F.lit(1).alias("k"), F.col("id").alias("t"))
    ranged = range_sorted(df, [F.col("k").asc(), F.col("t").asc()], num_partitions=8)
    assert ranged.select("_part").distinct().count() == 8
