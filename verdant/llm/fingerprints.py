"""Document fingerprints that follow edit distance: Order MinHash.

A text's elements are its pairs of neighbouring words and its runs of four characters, each numbered by occurrence so that repeats
count. Half of the ``SKETCHES`` hash functions take the pairs and half the runs, whatever the length of the text: pairs tell long texts
apart, and runs remain where a change of one word leaves few pairs. For each function the ``PICKED`` elements with the smallest hashes
are selected, put back into text order and hashed together. Unlike plain MinHash, moving passages around changes the fingerprint.
Two texts are as alike as the share of equal sketches.

``fingerprint_edits`` compares each document with the next one and with a copy of itself that ends in the start of the
next. Documents are cut into ranges by id; the first one of each range is also sent to the range before it, so texts move
once and no range needs another.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import bucket_of, whole_text

SKETCHES = 64
PICKED = 2
RUN = 4
BLOCK = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, SKETCHES), dtype=np.uint64) | np.uint64(1)


def _by_occurrence(found: np.ndarray) -> np.ndarray:
    """The hashes with repeats told apart: the second of an element, the third and so on each get their own."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    if not new.all():
        at = np.arange(len(found))
        nth = at - np.maximum.accumulate(np.where(new, at, 0))
        found[order] = ordered + nth.astype(np.uint64) * _SEEDS[0, 0]
    return found


def _word_pairs(words: list[bytes]) -> np.ndarray:
    """A hash for each pair of neighbouring words; a single word stands for itself."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return hashes[:-1] * _MIX ^ hashes[1:] if len(words) > 1 else hashes


def _character_runs(words: list[bytes]) -> np.ndarray:
    """A hash for each run of ``RUN`` characters, with one space between words; a shorter text is one run."""
    points = np.frombuffer(b" ".join(words).decode().encode("utf-32-le"), "<u4").astype(np.uint64)
    runs = np.zeros(max(1, len(points) - RUN + 1), np.uint64)
    for i in range(min(RUN, len(points))):
        runs ^= points[i:i + len(runs)]
        runs *= _MIX
        runs ^= runs >> np.uint64(29)
    return runs


def _sketches(elements: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A 16-bit number for each column of ``seeds``."""
    out = np.zeros(seeds.shape[1], np.uint16)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    seeds = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    step = max(1, BLOCK // len(elements))
    for a in range(0, len(out), step):
        hashes = short ^ seeds[0, a:a + step, None]
        hashes *= seeds[1, a:a + step, None]
        rows = np.arange(len(hashes))
        picked = []
        for _ in range(min(PICKED, len(elements))):
            least = hashes.argmin(axis=1)
            picked.append(least)
            hashes[rows, least] = np.iinfo(np.uint32).max
        tuples = np.zeros(len(hashes), np.uint64)
        for at in np.sort(picked, axis=0):
            tuples = (tuples ^ elements[at]) * _MIX
            tuples ^= tuples >> np.uint64(31)
        out[a:a + step] = (tuples >> np.uint64(16)).astype(np.uint16)
    return out


def order_minhash(data: bytes) -> np.ndarray:
    """``SKETCHES`` 16-bit numbers; all zero for a text without words."""
    words = data.split()
    if not words:
        return np.zeros(SKETCHES, np.uint16)
    half = SKETCHES // 2
    return np.concatenate([_sketches(_by_occurrence(_word_pairs(words)), _SEEDS[:, :half]),
                           _sketches(_by_occurrence(_character_runs(words)), _SEEDS[:, half:])])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal sketches, 0 to 1."""
    return float((a == b).mean())


def as_text(sketches: np.ndarray) -> str:
    return sketches.astype(">u2").tobytes().hex()


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


_COLUMNS = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compare(batches):
    """Rows in order; each is compared with the row below, which may only be there for that."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    above = None
    for batch in batches:
        out = []
        for id, text, borrowed in zip(batch.column("id"), batch.column("text"), batch.column("borrowed")):
            text = text.as_py()
            if above is None and borrowed.as_py():
                continue
            sketches = order_minhash(text.encode())
            if above is not None:
                before, words, own = above
                changed = edited(words, text)
                data = changed.encode()
                other = order_minhash(data) if changed != words else own
                out.append((before.as_py(), len(words), hashlib.sha256(data).hexdigest(), as_text(own), as_text(other),
                            likeness(own, other), likeness(own, sketches)))
            above = None if borrowed.as_py() else (id, text, sketches)
        columns = list(zip(*out)) if out else [()] * len(names)
        types = [batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def fingerprint_edits(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its fingerprint, that of its edited copy, and how near it is to that and to the next row.

    Rows follow each other by descending whole-number id, rows without one last and rows that share one by a hash of
    the text; after the last comes the first. A null text is empty. A single row is its own next one.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = df.select(F.col(id).alias("id")).where("id IS NOT NULL")
    bounds = sorted(set(map(int, ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)))) \
        if parts > 1 else []
    text_column = whole_text(text)
    rows = df.select(F.col(id).alias("id"), text_column.alias("text"), F.xxhash64(text_column).alias("tie"))
    # Ranges count from the largest id; rows without an id come in a range of their own at the end.
    rows = rows.withColumn("range", F.coalesce(len(bounds) - bucket_of(F.col("id"), bounds), F.lit(len(bounds) + 1)))

    low = F.coalesce(F.col("id"), F.lit(-2**63))
    first = rows.groupBy("range").agg(F.max(F.struct(low.alias("id"), "tie")).alias("first"))
    every = Window.orderBy("range")
    heads = first.select(
        F.col("range").alias("own"), "first",
        F.coalesce(F.lag("range").over(every), F.max("range").over(
            every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    is_head = (low == F.col("first.id")) & (F.col("tie") == F.col("first.tie"))
    place = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("before").alias("range"), F.lit(True).alias("borrowed"))
    dealt = (
        rows.join(F.broadcast(heads), F.col("range") == F.col("own"))
        .select("id", "text", "tie", F.explode(F.when(is_head, F.array(place, lent)).otherwise(F.array(place))).alias("to"))
        .select("id", "text", "tie", "to.*")
    )
    schema = dealt.select("id").schema.simpleString().removeprefix("struct<").removesuffix(">")
    out = (
        dealt.repartition("range")
        .sortWithinPartitions("range", "borrowed", F.col("id").desc_nulls_last(), F.col("tie").desc())
        .mapInArrow(_compare, f"{schema}, {_COLUMNS}")
    )
    return out.withColumnRenamed("id", id)
