"""Grouping rows into connected components of a link relation.

``connected_components`` runs the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014) as DataFrame joins and aggregations: every round moves each
node's edges towards the smallest id it can see, and the edge set converges
to stars around each component's smallest id in O(log^2 n) rounds. Each
round's edges are checkpointed to the shared checkpoint folder, so lineage
stays short and a lost executor never replays earlier rounds.

Links are built without enumerating all pairs of a large group: rows that
share a key link to the key's smallest id (a star), and nearby points are
bucketed into grid cells small enough that a whole cell is linked as a
star, leaving only pairs in neighbouring cells to be measured.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge, once each."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-linked to its smallest neighbour-or-self."""
    both = _undirected(edges)
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_m"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are re-linked to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()
    smallest = oriented.groupBy("hi").agg(F.min("lo").alias("_m"))
    linked = oriented.join(smallest, "hi").where(F.col("lo") != F.col("_m"))
    return (
        linked.select(F.col("lo").alias("src"), F.col("_m").alias("dst"))
        .unionByName(smallest.select(F.col("hi").alias("src"), F.col("_m").alias("dst")))
        .distinct()
    )


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets are equal (equal sizes, nothing missing)."""
    return a.count() == b.count() and a.join(b, ["src", "dst"], "left_anti").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the component's smallest node) for every node of ``edges``.

    ``edges`` has columns ``src`` and ``dst`` (non-null, comparable ids);
    links are undirected, and a self-link makes a node a component of one.
    Rounds repeat until a large-star plus small-star round leaves the edge
    set unchanged; only counts reach the driver.
    """
    checkpoint_root(edges.sparkSession)
    start = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    start = start.checkpoint(eager=True)
    nodes = start.select(F.col("src").alias("node")).unionByName(start.select(F.col("dst").alias("node")))
    current = _small_star(_large_star(start)).checkpoint(eager=True)
    while True:
        following = _small_star(_large_star(current)).checkpoint(eager=True)
        if _same_edges(following, current):
            break
        current = following
    # Converged: every non-root node has exactly one edge, to its root.
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        nodes.distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``, the member count of each row's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")


# ---------------------------------------------------------------------------
# links between rows sharing a key


def star_links(rows: DataFrame, id_column: str, key: Column) -> DataFrame:
    """Link every row whose ``key`` is not null to the smallest id sharing it.

    One edge per row rather than all pairs of the group; the minimum is a
    partial aggregate, so a key held by a third of all rows stays balanced.
    """
    keyed = rows.select(F.col(id_column).alias("src"), key.alias("_key")).where(F.col("_key").isNotNull())
    hubs = keyed.groupBy("_key").agg(F.min("src").alias("dst"))
    return keyed.join(hubs, "_key").select("src", "dst")


# ---------------------------------------------------------------------------
# links between points within a distance on the sphere


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def great_circle_km(x1, y1, z1, x2, y2, z2) -> Column:
    """Great-circle distance between two unit vectors, on the Earth's sphere.

    Computed from the chord length, which equals the haversine distance for
    valid coordinates and stays well defined for any input.
    """
    chord = F.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2 + (z1 - z2) ** 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2))


def _neighbour_offsets(reach: int) -> list[tuple[int, int, int]]:
    """Cell offsets in one half-space (each unordered cell pair once)."""
    steps = range(-reach, reach + 1)
    return [d for d in itertools.product(steps, steps, steps) if d > (0, 0, 0)]


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def proximity_links(points: DataFrame, km: float) -> DataFrame:
    """Links between points (``id, latitude, longitude``) at most ``km`` apart.

    Points are placed on the unit sphere and bucketed into cubic cells whose
    diagonal is the chord of ``km``: all points of a cell are within ``km``
    of each other and are linked as a star around the cell's smallest id.
    Across cells, only distinct locations are compared, each with the
    locations of the (at most 62, a fixed set) neighbouring cells in one
    half-space, and only pairs within ``km`` are kept. Many rows at one
    place thus cost one comparison per neighbouring location, never pairs
    among themselves. Points without finite coordinates have no distance to
    anything and get no links.
    """
    if km < 0:
        raise ValueError("km must not be negative")
    chord = 2 * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    # Zero distance links only identical points, which share any cell.
    cell = max(chord / math.sqrt(3) * (1 - 1e-9), 1e-12)
    xyz = _unit_vector(F.col("latitude"), F.col("longitude"))
    located = points.where(_finite("latitude") & _finite("longitude")).select(
        "id", xyz[0].alias("x"), xyz[1].alias("y"), xyz[2].alias("z")
    )
    cells = ["cx", "cy", "cz"]
    located = located.select(
        "*", *[F.floor(F.col(c) / F.lit(cell)).cast("long").alias(f"c{c}") for c in ("x", "y", "z")]
    )
    intra = star_links(located, "id", F.struct(*cells))

    places = located.groupBy("x", "y", "z", *cells).agg(F.min("id").alias("id"))
    offsets = _neighbour_offsets(math.ceil(chord / cell) if chord > 0 else 0)
    if not offsets:
        return intra
    shift = F.explode(F.array(*[F.struct(*[F.lit(v).alias(f"d{i}") for i, v in enumerate(o)]) for o in offsets]))
    shifted = places.select("*", shift.alias("_d")).select(
        F.col("id").alias("id2"),
        F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("z").alias("z2"),
        *[(F.col(c) + F.col(f"_d.d{i}")).alias(c) for i, c in enumerate(cells)],
    )
    near = places.join(shifted, cells).where(
        great_circle_km(F.col("x"), F.col("y"), F.col("z"), F.col("x2"), F.col("y2"), F.col("z2")) <= F.lit(km)
    )
    inter = near.select(F.col("id").alias("src"), F.col("id2").alias("dst"))
    return intra.unionByName(inter)


# ---------------------------------------------------------------------------
# the grouping queries


def origin_clusters(origin: DataFrame, km: float = 1.0) -> DataFrame:
    """Origins within ``km`` of each other, chained: ``origin_id, cluster_id, size``.

    Only origins in clusters of two or more are returned; ``cluster_id`` is
    the cluster's smallest origin id.
    """
    points = origin.select("id", "latitude", "longitude")
    links = proximity_links(points, km)
    groups = with_component_sizes(connected_components(links))
    return groups.where(F.col("size") >= 2).select(
        F.col("node").alias("origin_id"), F.col("component").alias("cluster_id"), "size"
    )


def text_key(c: Column) -> Column:
    """Text without surrounding spaces, in lower case; null when nothing is left."""
    key = F.lower(F.trim(c))
    return F.when(key != "", key)


def person_keys(name: Column, email: Column, phone: Column) -> tuple[Column, Column]:
    """Two keys, each of which is shared only by rows of one person: the email, and the phone's digits with the name."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return text_key(email), F.concat(F.when(digits != "", digits), F.lit(" "), text_key(name))


def botanist_identity_groups(botanist: DataFrame) -> DataFrame:
    """Botanist rows that are one person: ``id, group_id, size`` for every row.

    Rows are linked by an equal email (trimmed, lower-cased, non-empty), or
    by an equal name (trimmed, lower-cased, non-empty) together with an
    equal phone reduced to its digits (non-empty). Groups are the connected
    components; an unlinked row is a group of one.
    """
    email, name_phone = person_keys(F.col("botanist_name"), F.col("botanist_email"), F.col("botanist_phone"))
    rows = botanist.select("id", "botanist_name", "botanist_email", "botanist_phone")
    links = (
        star_links(rows, "id", email)
        .unionByName(star_links(rows, "id", name_phone))
        .unionByName(rows.select(F.col("id").alias("src"), F.col("id").alias("dst")))
    )
    groups = with_component_sizes(connected_components(links))
    return groups.select(F.col("node").alias("id"), F.col("component").alias("group_id"), "size")
