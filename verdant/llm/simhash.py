"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

A fingerprint has a bit for every position that is set in over half of the 64-bit hashes of the text's word
shingles. Fingerprints that differ in at most ``distance`` bits are linked, and linked documents form groups.

Links are found with the general pigeonhole principle. The bits are cut into partitions and
each gets a threshold of its own, such that the thresholds plus one sum to ``distance`` + 1: two linked fingerprints
then agree within the threshold in at least one partition. Bits that tend to differ together are put into the same partition,
and dynamic programming chooses thresholds with the fewest expected candidates, both from counts over all fingerprints.
A threshold of 0 probes one bucket; 1 and 2 probe the buckets one bit away as well.

Equal fingerprints are one row from the start. Inside a bucket, a search that removes each fingerprint once
it is reached returns a spanning forest: at most one link per fingerprint, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import ascii_lower, rows_apart, whole_text
from verdant.operators.graph import connected_components
from verdant.session import checkpoint_root

BITS = 64
WORDS = 4
DISTANCE = 4
SEED = 42
BLOCK = 1 << 15


def simhash(data: bytes, words: int = WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; zero for a text without words."""
    tokens = data.split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    last = ends[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        part = hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhashes(words: int):
    """A function of a binary text column: the fingerprint of each text."""

    @F.arrow_udf("bigint")
    def fingerprints(text: pa.Array) -> pa.Array:
        return pa.array([simhash(data, words) for data in text.to_pylist()], pa.int64())

    return fingerprints


def as_hex(fingerprint: str):
    """A fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


@dataclass(frozen=True)
class Partition:
    """Bits probed together, and how many of them may differ (-1: the partition is not probed)."""

    bits: tuple[int, ...]
    threshold: int


def bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set (64 x 64), over all rows."""

    def count(batches):
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.asarray(batch.column(0)).astype(">i8")
            for at in range(0, len(values), BLOCK):
                bits = np.unpackbits(values[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
                both += bits.T @ bits
                n += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n).astype(np.int64))], ["cell", "n"])

    cells = fingerprints.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n"))
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def plan_partitions(n: int, both: np.ndarray, distance: int = DISTANCE) -> list[Partition]:
    """Partitions and thresholds with the least expected work for ``n`` fingerprints.

    For 1 to ``distance`` + 1 partitions of even width, correlated bits are gathered greedily, and the
    thresholds are allocated by dynamic programming over probes plus expected candidate pairs.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list[Partition]] | None = None
    for parts in range(1, distance + 2):
        free, groups = list(range(BITS)), []
        for p in range(parts):
            group = [max(free, key=lambda b: spread[b])]
            free.remove(group[0])
            while len(group) < BITS // parts + (p < BITS % parts):
                group.append(max(free, key=lambda b: linked[b, group].sum()))
                free.remove(group[-1])
            groups.append(tuple(sorted(group)))
        # reached[u]: least work with thresholds plus one summing to u so far
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            differ = np.array([1.0])  # chance of 0, 1, 2 ... differing bits in this partition
            for b in group:
                q = 2 * share[b] * (1 - share[b])
                differ = np.convolve(differ, [1 - q, q])
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (work, chosen) in reached.items():
                for t in range(-1, min(2, len(group)) + 1):
                    # Probing one bit away brings together all pairs within two bits.
                    radius = (t + 1) // 2
                    cost = 0.0 if t < 0 else 20.0 * n * (1 + radius * len(group)) + n * n / 2 * (
                        differ[0] if not radius else differ[0] * (1 + len(group)) + 2 * differ[1:3].sum())
                    total = min(used + t + 1, distance + 1)
                    if total not in following or work + cost < following[total][0]:
                        following[total] = (work + cost, [*chosen, t])
            reached = following
        if distance + 1 in reached and (best is None or reached[distance + 1][0] < best[0]):
            best = (reached[distance + 1][0], [Partition(g, t) for g, t in zip(groups, reached[distance + 1][1])])
    return [p for p in best[1] if p.threshold >= 0]


def probes(fingerprints: np.ndarray, partitions: list[Partition]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition number, bucket and fingerprint of every probe."""
    which, buckets, values = [], [], []
    for number, partition in enumerate(partitions):
        masks = [np.uint64(1) << np.uint64(BITS - 1 - b) for b in partition.bits]
        own = fingerprints & np.bitwise_or.reduce(masks)
        for flip in [np.uint64(0), *(masks if partition.threshold else [])]:
            which.append(np.full(len(own), number, np.int32))
            buckets.append(own ^ flip)
            values.append(fingerprints)
    return np.concatenate(which), np.concatenate(buckets), np.concatenate(values)


def spanning_links(values: np.ndarray, distance: int = DISTANCE) -> tuple[list[int], list[int]]:
    """Links joining all of ``values`` that ``distance`` bits or fewer connect, one per value reached."""
    left, sources, targets = np.unique(values), [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                found = left[near]
                left = left[~near]
                frontier.extend(found)
                sources.extend([node] * len(found))
                targets.extend(found)
    return sources, targets


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``src, dst``: links that connect all distinct fingerprints within ``distance`` bits."""
    partitions = plan_partitions(*bit_counts(fingerprints), distance)

    def probe(batches):
        for batch in batches:
            which, bucket, value = probes(np.asarray(batch.column(0)).view(np.uint64), partitions)
            yield pa.RecordBatch.from_arrays(
                [pa.array(which), pa.array(bucket.view(np.int64)), pa.array(value.view(np.int64))],
                ["partition", "bucket", "fingerprint"])

    def verify(batches):
        """Rows come sorted by bucket; the last bucket of a batch waits for its other rows."""
        held = [np.zeros(0, np.int64)] * 3

        def links(columns, ends):
            found = [spanning_links(part.view(np.uint64), distance)
                     for part in np.split(columns[2], ends) if len(part) > 1]
            pairs = [np.array([x for f in found for x in f[side]], np.uint64).view(np.int64) for side in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], ["src", "dst"])

        for batch in batches:
            columns = [np.concatenate([h, np.asarray(c)]) for h, c in zip(held, batch.columns)]
            if not len(columns[0]):
                continue
            ends = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)) + 1
            if len(ends):
                yield links([c[:ends[-1]] for c in columns], ends[:-1])
                columns = [c[ends[-1]:] for c in columns]
            held = columns
        yield links(held, [])

    return (
        fingerprints.select("fingerprint").mapInArrow(probe, "partition int, bucket bigint, fingerprint bigint")
        .repartition("partition", "bucket").sortWithinPartitions("partition", "bucket")
        .mapInArrow(verify, "src bigint, dst bigint").distinct()
    )


def _with_components(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct`` fingerprints and their other columns, each with the ``component`` that links put it in."""
    components = connected_components(fingerprint_links(distinct, distance))
    return distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        *distinct.columns, F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = WORDS,
                          distance: int = DISTANCE) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``df``.

    ``component_id`` is the smallest id of the documents that links reach, the row's own included. Null
    and empty texts have fingerprint zero and are linked like any other. Rows that repeat an id each
    get their row; a null id never names a group unless the group has no other.
    """
    checkpoint_root(df.sparkSession)
    documents = df.select(F.col(id).alias("id"), ascii_lower(whole_text(text)).cast("binary").alias("text")) \
        .select("id", simhashes(words)("text").alias("fingerprint")).checkpoint()
    distinct = documents.groupBy("fingerprint").agg(F.min("id").alias("smallest")).checkpoint()
    placed = _with_components(distinct, distance)
    named = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = placed.join(named, "component").select("fingerprint", "component_id")
    return documents.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def one_of_each_group(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id come last, and rows that share one are told apart by a hash of the text. Rows are numbered
    and checkpointed first, so that of rows equal in both exactly one stays.
    """
    checkpoint_root(df.sparkSession)
    rows = rows_apart(df).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    own_id, own_text = F.col(f"row.`{id}`"), whole_text(F.col(f"row.`{text}`"))
    place = F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), F.xxhash64(own_text).alias("tie"), "number")
    documents = rows.select(place.alias("place"), ascii_lower(own_text).cast("binary").alias("text")) \
        .select("place", simhashes(WORDS)("text").alias("fingerprint"))
    distinct = documents.groupBy("fingerprint").agg(F.min("place").alias("first")).checkpoint()
    kept = _with_components(distinct, DISTANCE).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.number").alias("number")), "number", "left_semi").select("row.*")
