import random

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import SCHEMA, prose, rows
from verdant.llm import simhash


def slow_simhash(text):
    words = text.lower().encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "One", "two words"]
    for _ in range(40):
        words = prose(rng, rng.randint(5, 400)).split()
        for _ in range(rng.choice([1, 1, 2, 9])):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
    out = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    values = [slow_simhash(t or "") for t in texts]
    assert [out[i].fingerprint % 2**64 for i in range(len(texts))] == values
    assert [out[i].component_id for i in range(len(texts))] == components(values, 4)


@pytest.mark.parametrize("n", [100, 10**7, 10**11])
def test_planned_partitions_meet_every_linked_pair(n):
    rng = np.random.default_rng(n % 97)
    plan = simhash.plan_partitions(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4)
    assert sum(p.threshold + 1 for p in plan) >= 5
    a = rng.integers(0, 2**63, 300, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    places = [set(), set()]
    for side, values in enumerate((a, b)):
        which, bucket, _ = simhash.probes(values, plan)
        for w, x, i in zip(which, bucket, np.tile(np.arange(300), len(which) // 300)):
            places[side].add((int(w), int(x), int(i)))
    assert {i for _, _, i in places[0] & places[1]} == set(range(300))


def test_odd_rows_and_empty_table(spark, odd_documents):
    assert simhash.near_duplicate_groups(odd_documents).count() == odd_documents.count()
    one = simhash.one_of_each_group(odd_documents)
    assert one.columns == odd_documents.columns and one.where("doc_id = 5").count() == 0
    assert one.count() == simhash.near_duplicate_groups(odd_documents).select("component_id").distinct().count()
    assert simhash.one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_is_left_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    built = [(1, a), (1, a), (2, a), (None, b), (None, b), (2, c), (None, d), (4, d), (4, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x", None) for i, t in built], SCHEMA).repartition(4)
    left = [(r.doc_id, r.text) for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (None, b), (2, c), (4, d)], key=str)
