"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

A word's number is a 64-bit hash of its language and spelling, and a run of the job makes sure that no two words share one. The numbers of a
phrase are packed into one long number, which a reversible permutation spreads evenly; its leading bits, the quotient, say where it belongs,
and the remainder is stored in full, so no two phrases are ever confused. Phrases sorted that way with their counts are a counting quotient filter. Each block of text makes one per range of
quotients, and the sorted filters of a range are merged by adding the counts of equal phrases.

A phrase is counted only where both phrases one word shorter (for pairs: both words) are frequent. These are looked up in a bitmap of fixed size, so a lookup
may succeed by chance: that costs a counter, and the exact counts decide.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import whole_text
from verdant.session import checkpoint_root, work_path

LONGEST = 5
LEAST_COUNT = 100
#: Words in a block, phrases that a task merges before it hands them on, and phrases in a merged range, about.
BLOCK_WORDS = 1_000_000
HELD_PHRASES = 3_000_000
RANGE_PHRASES = 4_000_000
BITMAP_BITS = 26

BREAK = b"\xff"  # No byte of UTF-8 text.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)
HALF = np.uint64(32)


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with ``BREAK`` where a phrase may not go on."""
    return text.encode().translate(LETTERS).replace(BREAK, b" \xff ").split()


def packed(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The phrases of ``size`` word numbers starting at ``at``, one per column."""
    return np.stack([ids[at + i] for i in range(size)])


def _salt(rows: np.ndarray) -> np.ndarray:
    """A number made of all rows but the first."""
    salt = np.zeros(rows.shape[1], np.uint64)
    for row in rows[1:]:
        salt = (salt ^ row) * np.uint64(ODD)
        salt ^= salt >> HALF
    return salt


def permuted(rows: np.ndarray) -> np.ndarray:
    """``rows`` with the first one spread over all 64-bit numbers; ``restored`` takes it back."""
    first = rows[0] ^ _salt(rows)
    first = (first ^ first >> HALF) * np.uint64(ODD)
    return np.concatenate([(first ^ first >> HALF)[None], rows[1:]])


def restored(rows: np.ndarray) -> np.ndarray:
    first = (rows[0] ^ rows[0] >> HALF) * np.uint64(INVERSE)
    return np.concatenate([(first ^ first >> HALF ^ _salt(rows))[None], rows[1:]])


def counted(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``rows`` in ascending order, with the sums of their ``counts`` (default: 1 each)."""
    if not rows.shape[1]:
        return rows, np.zeros(0, np.int64)
    given, order = rows, np.argsort(rows[0], kind="stable")
    rows = given[:, order]
    same = rows[0, 1:] == rows[0, :-1]
    if (same & (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)).any():
        # Different phrases share their first 64 bits, so all rows decide.
        order = np.lexsort(given[::-1])
        rows = given[:, order]
    starts = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))
    if counts is None:
        return rows[:, starts], np.diff(np.append(starts, rows.shape[1]))
    return rows[:, starts], np.add.reduceat(counts[order], starts)


def _quotient_bits(n: int) -> int:
    return max(1, n.bit_length() - 1)


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit numbers, all first bytes before all second ones, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    planes = np.frombuffer(data, np.uint8).reshape(-1, n)
    wide[:, :len(planes)] = planes.T
    return wide.view("<u8")[:, 0].astype(np.uint64)


def to_filter(rows: np.ndarray, counts: np.ndarray, range_bits: int) -> dict:
    """A counting quotient filter of sorted permuted phrases that agree in their first ``range_bits`` bits.

    Each phrase sets one bit in ``quotients``, at its quotient plus its place in the filter. What the range and the quotient don't tell
    of the first row is in ``remainders``, and the other rows in ``rest``.
    """
    n = rows.shape[1]
    bits = _quotient_bits(n)
    left = np.uint64(64 - range_bits - bits)
    quotients = rows[0] >> left & np.uint64((1 << bits) - 1)
    marks = np.zeros(n + (1 << bits), bool)
    marks[quotients.astype(np.int64) + np.arange(n)] = True
    return {"n": n, "quotients": np.packbits(marks).tobytes(),
            "remainders": _planes(rows[0] & np.uint64((1 << int(left)) - 1), -(-int(left) // 8)),
            "rest": b"".join(_planes(row, 8) for row in rows[1:]),
            "counts": _planes(counts, -(-int(counts.max()).bit_length() // 8))}


def from_filter(found: dict, part: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases and counts of a filter of range ``part``."""
    n = found["n"]
    bits = _quotient_bits(n)
    left = np.uint64(64 - range_bits - bits)
    marks = np.unpackbits(np.frombuffer(found["quotients"], np.uint8))
    quotients = (np.flatnonzero(marks) - np.arange(n)).astype(np.uint64)
    first = np.uint64((part << (64 - range_bits)) if range_bits else 0) | quotients << left | _from_planes(found["remainders"], n)
    rest = [_from_planes(found["rest"][i:i + 8 * n], n) for i in range(0, len(found["rest"]), 8 * n)]
    return np.stack([first, *rest]), _from_planes(found["counts"], n).astype(np.int64)


def _places(first: np.ndarray) -> np.ndarray:
    """Bits of the bitmap that stand for permuted phrases."""
    return (first >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def phrase_starts(ids: np.ndarray, size: int, bitmap: np.ndarray) -> np.ndarray:
    """Where phrases of ``size`` words start whose parts one word shorter are both in ``bitmap``; 0 in ``ids`` is a break."""
    shorter = size - 1
    whole = np.ones(max(len(ids) - shorter + 1, 0), bool)
    for i in range(shorter):
        whole &= ids[i:len(whole) + i] > 0
    at = np.flatnonzero(whole)
    places = _places(permuted(packed(ids, at, shorter))[0])
    whole[at] = bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0
    return np.flatnonzero(whole[:-1] & whole[1:])


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    path = work_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BLOCK = pa.schema([("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("numbers", pa.binary()), ("lang", pa.string()),
                   ("stream", pa.binary())])


def _blocks(rows: DataFrame, seed: int) -> DataFrame:
    """Texts of a task and language as blocks: the distinct words with counts and numbers, and all words as places in that list.

    Places count from 1, and 0 is a break.
    """

    def block(lang, places, parts):
        stream = np.concatenate(parts)
        words = [w for w in places if w != BREAK]
        start = lang.encode() + BREAK
        numbers = np.array([0, *(xxhash.xxh3_64_intdigest(start + w, seed) or 1 for w in words)], np.uint64)
        counts = np.bincount(stream, minlength=len(words) + 1)[1:]
        return pa.RecordBatch.from_pylist([{"words": [w.decode() for w in words], "counts": counts, "numbers": numbers.tobytes(),
                                            "lang": lang, "stream": stream.tobytes()}], BLOCK)

    def read(batches):
        size, held = 0, {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if lang not in held:
                    places = defaultdict(None, {BREAK: 0})
                    places.default_factory = places.__len__
                    held[lang] = places, []
                words = words_of(text.as_py()) + [BREAK]
                held[lang][1].append(np.fromiter(map(held[lang][0].__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield from (block(name, *found) for name, found in held.items())
                    size, held = 0, {}
        yield from (block(name, *found) for name, found in held.items())

    return rows.mapInArrow(read, "words array<string>, counts array<bigint>, numbers binary, lang string, stream binary")


@F.arrow_udf(T.ArrayType(T.LongType()))
def _listed(numbers: pa.Array) -> pa.Array:
    """The word numbers of blocks, without the break's."""
    return pa.array([np.frombuffer(n.as_py(), np.int64)[1:] for n in numbers], pa.list_(pa.int64()))


@F.arrow_udf(T.LongType())
def _place(number: pa.Array) -> pa.Array:
    """The bit that stands for a word."""
    return pa.array(_places(permuted(number.to_numpy().view(np.uint64)[None])[0]), pa.int64())


def _counted_words(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of ``rows``, and every word with its number ``id`` and count ``f``; hashes anew if two words share a number."""
    seed = 0
    while True:
        blocks = _stored(_blocks(rows, seed), "phrase-blocks")
        listed = blocks.select("lang", F.explode(F.arrays_zip("words", "counts", _listed("numbers").alias("ids"))).alias("w"))
        words = listed.groupBy(F.col("w.ids").alias("id"), "lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")).checkpoint()
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return blocks, words
        seed += 1


FILTER = "n int, quotients binary, remainders binary, rest binary, counts binary"


def _frequent_phrases(blocks: DataFrame, size: int, bitmap: np.ndarray, range_bits: int, least: int) -> DataFrame:
    """``ids``, ``f`` and ``place`` (in the bitmap) of the phrases of ``size`` words that occur ``least`` times."""

    def merged(found: list) -> tuple[np.ndarray, np.ndarray]:
        return counted(np.concatenate([r for r, _ in found], axis=1), np.concatenate([c for _, c in found]))

    def filters(found: list) -> pa.RecordBatch:
        rows, counts = merged(found)
        parts = (rows[0] >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(rows.shape[1], np.int64)
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        return pa.RecordBatch.from_pylist(
            [{"part": int(parts[a]), **to_filter(rows[:, a:b], counts[a:b], range_bits)} for a, b in zip(starts, [*starts[1:], len(parts)])],
            pa.schema([("part", pa.int32()), ("n", pa.int32()), *[(c, pa.binary()) for c in ("quotients", "remainders", "rest", "counts")]]))

    def count(batches):
        held = []
        for batch in batches:
            for stream, numbers in zip(batch.column("stream"), batch.column("numbers")):
                ids = np.frombuffer(numbers.as_py(), np.uint64)[np.frombuffer(stream.as_py(), np.int32)]
                held.append(counted(permuted(packed(ids, phrase_starts(ids, size, bitmap), size))))
                if sum(len(c) for _, c in held) >= HELD_PHRASES:
                    yield filters(held)
                    held = []
        if held:
            yield filters(held)

    def merge(table: pa.Table) -> pa.Table:
        rows, counts = merged([from_filter(f, f["part"], range_bits) for f in table.to_pylist()])
        rows, counts = rows[:, counts >= least], counts[counts >= least]
        ids = pa.FixedSizeListArray.from_arrays(pa.array(restored(rows).T.ravel().view(np.int64)), size)
        return pa.table({"ids": ids.cast(pa.list_(pa.int64())), "f": counts, "place": _places(rows[0])})

    return blocks.select("stream", "numbers").mapInArrow(count, "part int, " + FILTER).groupBy("part").applyInArrow(
        merge, "ids array<bigint>, f bigint, place bigint")


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of ``place`` as one bitmap; Spark's functions for it count from 1."""
    place = F.col("place") + 1
    blocks = phrases.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for block, bits in blocks:
        bitmap[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def collocations(df: DataFrame, least: int = LEAST_COUNT, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` >= ``least`` times is cut in two where that makes it look least surprising: ``l`` and ``r`` count the
    parts, ``n`` all words of the language, and the score is 1000 a n / (l r), rounded down. Phrases that only ever occur
    inside one longer phrase are left out. Phrases don't reach over punctuation or line ends. A null language is read
    as ``und``; null and empty texts and empty tables add nothing.
    """
    rows = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), whole_text(F.col(f"`{text}`")).alias("text"))
    checkpoint_root(df.sparkSession)
    blocks, words = _counted_words(rows)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n")).checkpoint()
    words = words.where(F.col("f") >= least)

    n = totals.agg(F.sum("n")).first()[0] or 0
    range_bits = (n // RANGE_PHRASES).bit_length()
    levels = []
    for size in range(2, LONGEST + 1):
        shorter = levels[-1] if levels else words.select(_place("id").alias("place"))
        levels.append(_frequent_phrases(blocks, size, _bitmap(shorter), range_bits, least).checkpoint())
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return _ranked(phrases.select("ids", "f"), words, totals, top)


def _ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best ``phrases`` (``ids``, ``f``) of each language, scored by their weakest cut."""
    size = F.size("ids")
    # A phrase inside a longer one is also inside one that is longer by a single word and at least as frequent.
    inside = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), F.col("f").alias("longer"))
    free = phrases.join(inside.groupBy("ids").agg(F.max("longer").alias("longer")), "ids", "left").where("longer IS NULL OR longer < f")

    named = free.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id").groupBy("ids").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase"))
    parts = phrases.unionByName(words.select(F.array("id").alias("ids"), "f"))
    cuts = free.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .withColumns({"left": F.slice("ids", F.lit(1), F.col("k")), "right": F.slice("ids", F.col("k") + 1, size - F.col("k"))}) \
        .join(parts.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left") \
        .join(parts.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right") \
        .join(named, "ids").join(totals, "lang")
    score = F.expr("1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(16, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    weakest = cuts.withColumn("score", score).groupBy("ids").agg(
        F.min(F.struct("score", "k", "lang", "phrase", "a", "l", "r", "n")).alias("cut")).select("cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
