from collections import Counter

import numpy as np

from tests.llm.conftest import SCHEMA
from verdant.llm.sharding import communication_matrix, hypergeometric, shard_rows


def test_matrix_has_the_given_sums():
    matrix = np.array(communication_matrix([5, 0, 100, 17], [40, 41, 41], seed=3))
    assert matrix.sum(1).tolist() == [5, 0, 100, 17] and matrix.sum(0).tolist() == [40, 41, 41]


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = Counter(hypergeometric(rng, 3, 4, 2) for _ in range(20000))
    for k, share in enumerate([6 / 21, 12 / 21, 3 / 21]):
        assert abs(drawn[k] / 20000 - share) < 0.02
    assert abs(hypergeometric(rng, 10**11, 3 * 10**11, 4 * 10**6) - 10**6) < 10**4


def test_every_row_gets_one_place_and_shards_are_even(spark):
    df = spark.range(1003).withColumnRenamed("id", "k").selectExpr("k", "k % 7 AS shard")
    out = shard_rows(df, 24, by=["k"]).collect()
    assert sorted(r.k for r in out) == list(range(1003))
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(24):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sizes[shard]))
    assert [tuple(r) for r in sorted(out)] == [tuple(r) for r in sorted(shard_rows(df, 24, by=["k"]).collect())]


def test_odd_rows_and_empty_table(spark, odd_documents):
    out = shard_rows(odd_documents, 5, by=["doc_id"])
    assert out.count() == odd_documents.count()
    assert out.columns == [*odd_documents.columns, "shard", "slot"]
    assert shard_rows(spark.createDataFrame([], SCHEMA), 5, by=["doc_id"]).count() == 0
