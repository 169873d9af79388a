"""Connected components and the grouping queries against brute force.

Inputs are small rows built here, with long chains (to need many rounds),
one place holding many rows, missing and non-finite coordinates, and
names, emails and phones differing only in case, spaces or punctuation.
The names, emails and phone numbers are made up for the test.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from verdant.operators import graph


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(1, 300)]
    shuffled_chain = [(ids[i], ids[i + 1]) for ids in [rng.sample(range(1000, 1400), 400)] for i in range(399)]
    star = [(5000, 5000 + k) for k in range(1, 200)]
    loners = [(9000, 9000), (9001, 9001)]
    links = chain + shuffled_chain + star + loners
    edges = spark.createDataFrame(links, "src long, dst long")
    got = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    nodes = {n for link in links for n in link}
    want = _union_find(nodes, links)
    assert got == {n: want[n][0] for n in nodes}


def _haversine(a, b):
    p1, l1, p2, l2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


ORIGIN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city_id", T.LongType()),
])


@pytest.mark.parametrize("km", [1.0, 0.3, 5.0])
def test_origin_clusters_match_brute_force(spark, km):
    rng = random.Random(11)
    rows = []
    next_id = 1
    # A chain of points 0.8 km apart heading north-east: linked only through each other at 1 km.
    for i in range(40):
        rows.append((next_id, 51.0 + i * 0.8 / 111.2, 0.5, None))
        next_id += 1
    # One place holding many rows.
    for _ in range(150):
        rows.append((next_id, -33.9, 18.4, None))
        next_id += 1
    # Scattered points, some near the poles and the date line.
    for _ in range(200):
        lat = rng.choice([rng.uniform(-90, 90), rng.uniform(89.99, 90.0), rng.uniform(-1, 1)])
        lon = rng.choice([rng.uniform(-180, 180), rng.uniform(179.99, 180.0), rng.uniform(-180.0, -179.99)])
        rows.append((next_id, lat, lon, None))
        next_id += 1
    # Missing and non-finite coordinates are never linked.
    rows += [(next_id, None, 1.0, None), (next_id + 1, 1.0, None, None), (next_id + 2, float("nan"), 1.0, None),
             (next_id + 3, float("inf"), 2.0, None)]
    origin = spark.createDataFrame(rows, ORIGIN)
    got = {r["origin_id"]: (r["cluster_id"], r["size"]) for r in graph.origin_clusters(origin, km).collect()}

    valid = [r for r in rows if r[1] is not None and r[2] is not None and math.isfinite(r[1]) and math.isfinite(r[2])]
    links = [(a[0], b[0]) for i, a in enumerate(valid) for b in valid[i + 1:]
             if _haversine((a[1], a[2]), (b[1], b[2])) <= km]
    want = {n: v for n, v in _union_find([r[0] for r in valid], links).items() if v[1] >= 2}
    assert got == want


BOTANIST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("botanist_name", T.StringType()),
    T.StructField("botanist_email", T.StringType()),
    T.StructField("botanist_phone", T.StringType()),
])


def test_botanist_identity_groups_match_brute_force(spark):
    rows = [
        (1, "Ada Fern", "ada@example.org", "+1 (555) 010-0001"),
        (2, " ada fern ", "ADA@example.org ", None),          # same email, case and spaces
        (3, "ADA FERN", "other@example.org", "15550100001"),  # name + phone digits link to 1
        (4, "Ada Fern", "", "555 0100"),                      # empty email never links
        (5, "Bo Reed", None, "+44 20 0000 0000"),
        (6, "bo reed", "bo@example.org", "442000000000"),     # name + phone link to 5
        (7, "Bo Reed", "x@example.org", ""),                  # empty phone: no name link
        (8, None, None, None),
        (9, "", "", ""),
        (10, "Cy Moss", "chain@example.org", "1"),
        (11, "Cy Moss", "CHAIN@example.org", "2"),
        (12, "cy moss", "c2@example.org", "2"),               # chains to 11 through name + phone
        (13, "Dee Lark", "c2@example.org", None),             # and on to 12 through email
    ]
    rows += [(100 + k, "Hot Name", "hot@example.org", "9") for k in range(60)]
    df = spark.createDataFrame(rows, BOTANIST)
    got = {r["id"]: (r["group_id"], r["size"]) for r in graph.botanist_identity_groups(df).collect()}

    def key(s):
        s = (s or "").strip(" ").lower()
        return s or None

    def digits(s):
        d = "".join(ch for ch in (s or "") if ch in "0123456789")
        return d or None

    links = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_email = key(a[2]) is not None and key(a[2]) == key(b[2])
            same_person = (key(a[1]) is not None and key(a[1]) == key(b[1])
                           and digits(a[3]) is not None and digits(a[3]) == digits(b[3]))
            if same_email or same_person:
                links.append((a[0], b[0]))
    assert got == _union_find([r[0] for r in rows], links)
