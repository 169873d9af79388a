"""How far the sources of each language differ in their vocabulary.

The terms compared are those that enough documents of a language use. They are found by iceberg refinement: documents are counted
for short byte prefixes of their terms first, only prefixes with enough documents are made longer, and complete terms are counted for the
survivors alone, so the long tail of rare terms is never shuffled.

A prefix is looked up in a bitmap of fixed size, as the list of survivors grows with the corpus. A false hit costs a few more rows,
never a wrong result: the counts themselves are exact. A document is read whole by one task, so documents add up over tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import whole_text
from verdant.session import checkpoint_root

#: Term bytes: letters of ASCII, and every byte of a character beyond it. A-Z are lower-cased, and all else separates.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LEAST_DOCUMENTS = 30
#: Prefix lengths in bytes, before terms are counted as a whole; few terms are longer than the last.
LENGTHS = (5, 12)
BITMAP_BITS = 26
#: Counts that a task gathers before it hands them on.
HELD_COUNTS = 1_000_000
SCALE = 1_000_000_000
SMOOTHING = 5
#: Probabilities compared by one task at once: sources times terms.
CELLS = 500_000


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def place_of(lang: str, prefix: bytes) -> int:
    """Bit that stands for a language's prefix in the bitmap."""
    return xxhash.xxh3_64_intdigest(prefix, xxhash.xxh32_intdigest(lang)) >> (64 - BITMAP_BITS)


class _Survivors(dict):
    """Whether a term's prefix of ``length`` bytes is in the bitmap, by language and term, remembered for the latest terms."""

    def __init__(self, bitmap: np.ndarray | None, length: int, lang: str | None = None):
        super().__init__()
        self.bitmap, self.length, self.lang = bitmap, length, lang

    def __missing__(self, key):
        if len(self) >= HELD_COUNTS:
            self.clear()
        if self.lang is None:
            found = _Survivors(self.bitmap, self.length, key)
        else:
            place = place_of(self.lang, key[:self.length])
            found = self.bitmap is None or bool(self.bitmap[place >> 3] >> (place & 7) & 1)
        self[key] = found
        return found


def _columns(groups: dict[tuple, list[Counter]], names: list[str], words: pa.DataType) -> pa.RecordBatch:
    """One row per group and counted word: the group's parts, the word and its counts."""
    of_group, found, counts = [[] for _ in names], [], [[] for _ in next(iter(groups.values()), [None])]
    for group, counters in groups.items():
        found += counters[0]
        for column, part in zip(of_group, group):
            column += [part] * len(counters[0])
        for column, counter in zip(counts, counters):
            column += map(counter.__getitem__, counters[0])
    arrays = [*[pa.array(c, pa.string()) for c in of_group], pa.array(found, pa.binary()).cast(words), *[pa.array(c, pa.int64()) for c in counts]]
    return pa.RecordBatch.from_arrays(arrays, names=[*names, "word", *[f"n{i}" for i in range(len(counts))]])


def _prefix_documents(rows: DataFrame, length: int, bitmap: np.ndarray | None, before: int) -> DataFrame:
    """Documents per ``lang`` and ``prefix`` of ``length`` bytes, for terms whose prefix of ``before`` bytes survived."""

    def count(batches):
        counts, alive, size = defaultdict(lambda: [Counter()]), _Survivors(bitmap, before), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                terms, survives = set(terms_of(text.as_py())), alive[lang]
                found = {t[:length] for t in terms} if bitmap is None else {t[:length] for t in terms if survives[t]}
                counter = counts[lang,][0]
                size -= len(counter)
                counter.update(found)
                size += len(counter)
                if size >= HELD_COUNTS:
                    yield _columns(counts, ["lang"], pa.binary())
                    counts.clear()
                    size = 0
        if counts:
            yield _columns(counts, ["lang"], pa.binary())

    return rows.select("lang", "text").mapInArrow(count, "lang string, word binary, n0 bigint") \
        .groupBy("lang", F.col("word").alias("prefix")).agg(F.sum("n0").alias("documents"))


def _bitmap(prefixes: DataFrame) -> np.ndarray:
    """The bits of ``prefixes`` (``lang``, ``prefix``), at most 2 ** BITMAP_BITS of them, put together from blocks by Spark."""

    @F.arrow_udf("bigint")
    def place(lang: pa.Array, prefix: pa.Array) -> pa.Array:
        # Spark's bitmap functions count from 1.
        return pa.array([1 + place_of(a, b) for a, b in zip(lang.to_pylist(), prefix.to_pylist())], pa.int64())

    placed = prefixes.select(place("lang", "prefix").alias("place"))
    blocks = placed.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for block, bits in blocks:
        start = (block - 1) * len(bits)
        bitmap[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _term_counts(rows: DataFrame, bitmap: np.ndarray, length: int) -> DataFrame:
    """Documents and occurrences per ``lang``, ``source`` and complete ``term``, for terms whose prefix survived."""

    def count(batches):
        counts, alive, size = defaultdict(lambda: [Counter(), Counter()]), _Survivors(bitmap, length), 0
        for batch in batches:
            columns = batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")
            for lang, source, text in zip(*columns):
                survives = alive[lang]
                terms = [t for t in terms_of(text.as_py()) if survives[t]]
                documents, occurrences = counts[lang, source]
                size -= len(documents)
                documents.update(set(terms))
                occurrences.update(terms)
                size += len(documents)
                if size >= HELD_COUNTS:
                    yield _columns(counts, ["lang", "source"], pa.string())
                    counts.clear()
                    size = 0
        if counts:
            yield _columns(counts, ["lang", "source"], pa.string())

    return rows.mapInArrow(count, "lang string, source string, word string, n0 bigint, n1 bigint") \
        .groupBy("lang", "source", F.col("word").alias("term")).agg(F.sum("n0").alias("documents"), F.sum("n1").alias("occurrences"))


def kept_terms(df: DataFrame, least: int = LEAST_DOCUMENTS, text: str = "text", lang: str = "lang",
               source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term`` and ``occurrences`` of every term that ``least`` documents of its language have.

    Null texts, languages and sources are read as empty. The result is kept in the shared checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(*[whole_text(F.col(f"`{c}`")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    before, bitmap = 0, None
    for length in LENGTHS:
        alive = _prefix_documents(rows, length, bitmap, before).where(F.col("documents") >= least)
        before, bitmap = length, _bitmap(alive)
    counts = _term_counts(rows, bitmap, before).checkpoint()
    common = counts.groupBy("lang", "term").agg(F.sum("documents").alias("n")).where(F.col("n") >= least)
    return counts.join(common.select("lang", "term"), ["lang", "term"], "left_semi").select(
        "lang", "source", "term", "occurrences").checkpoint()


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in units of 1 / SCALE, rounded down, plus 1; exact at any size."""
    return F.expr(f"1 + CAST({count} + {SMOOTHING} AS DECIMAL(19, 0)) * CAST({SCALE} AS DECIMAL(10, 0)) "
                  f"DIV ({total} + {SMOOTHING} * n_terms)")


def _distances(cells: pa.Table) -> pa.Table:
    """Sum over the terms of one block of the differences between each two sources' shares.

    A row without a term gives the share of the terms that its source lacks.
    """
    block, names = cells.to_pandas(), cells.column("source").unique().to_pylist()
    at = {s: i for i, s in enumerate(names)}
    lacking, used = block[block.term.isna()], block[block.term.notna()]
    places, terms = used.term.factorize()
    shares = np.zeros((len(names), len(terms)), np.int64)
    shares[lacking.source.map(at)] = lacking.share.to_numpy()[:, None]
    shares[used.source.map(at), places] = used.share
    apart = np.array([np.abs(shares - row).sum(axis=1) for row in shares])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = [[block.lang[0]] * len(one), [names[i] for i in one], [names[i] for i in other], apart[one, other]]
    return pa.table(columns, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergence(df: DataFrame, least: int = LEAST_DOCUMENTS, top: int = 50, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets the sources of each language apart.

    Part ``pair`` gives the distance to each other source of the language, summed over all kept terms; part ``term`` the ``top``
    terms that the source uses more than its language as a whole, with the difference. Shares are smoothed integers, so nothing is rounded
    twice. Sources without any kept term still take part. Null texts, languages and sources are read as empty; an
    empty table gives an empty result.
    """
    counts = kept_terms(df, least, text, lang, source)
    groups = df.select(*[whole_text(F.col(f"`{c}`")).alias(n) for c, n in ((lang, "lang"), (source, "source"))]).distinct()
    used = counts.groupBy("lang", "term").agg(F.sum("occurrences").alias("lang_count")).checkpoint()
    langs = used.groupBy("lang").agg(F.count("term").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")), ["lang", "source"], "left") \
        .join(langs, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"]).checkpoint()

    shares = counts.join(totals, ["lang", "source"]).withColumn("share", _share("occurrences", "total"))
    usual = used.join(langs, "lang").select("lang", "term", _share("lang_count", "lang_total").alias("lang_share"))
    first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = shares.join(usual, ["lang", "term"]).where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)

    # Terms are dealt to blocks by a hash, and every source takes part in each block of its language.
    blocks = totals.groupBy("lang").agg(F.ceil(F.count("source") * F.max("n_terms") / CELLS).alias("n")).select(
        "lang", F.greatest("n", F.lit(1)).alias("blocks"))
    lacking = totals.join(blocks, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(0).alias("share"))
    cells = shares.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share").unionByName(lacking)
    pairs = cells.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value bigint") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(first))
    return pairs.unionByName(terms)
