"""Language-model scores by deleted interpolation.

The probability of a word is a mix of three maximum-likelihood estimates: after the word before it, on its own, and
uniform over the vocabulary. How much each counts depends on how often the word before it was seen; those weights are learned
by expectation-maximisation on a tenth of the training documents, against counts from which these documents are deleted.

The counts are as large as the corpus, so they are never gathered in one place. Documents are dealt to blocks of bounded
size. A block sends each of its distinct words and word pairs once, as sorted hashes, to the partition that counts
them, and gets back one number for each in the same order. Three exchanges, whose rows are arrays, replace a join of every token.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import ascii_lower, whole_text
from verdant.session import checkpoint_root

BLOCK_BYTES = 16 << 20
PAIR_BITS = 40
LEVELS = 48
STEPS = 4  # ratios are kept to a quarter of a power of two when the weights are learned
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _smallest(numbers: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them, its width first."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


class Block:
    """The tokens of some texts, and their distinct words and word pairs as sorted hashes."""

    def __init__(self, texts: list[bytes]):
        number: defaultdict = defaultdict()
        number.default_factory = number.__len__
        end = number[None]
        flat, lengths = [], []
        for data in texts:
            words = data.split()
            flat.extend(map(number.__getitem__, words))
            flat.append(end)
            lengths.append(len(words) + 1)
        tokens = np.array(flat, np.int64)
        del flat
        hashes = np.fromiter((_END if w is None else xxhash.xxh3_64_intdigest(w) for w in number), np.uint64, len(number))
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.words, self.word = hashes[order], place[tokens]
        self.lengths = np.array(lengths, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(self.words[self.word], 1)
        before[self.starts] = _START
        pair = (before * _MIX ^ self.words[self.word]) * _MIX
        pair ^= pair >> np.uint64(32)
        self.pairs, self.pair = np.unique(pair * _MIX, return_inverse=True)
        self.context = np.roll(self.word, 1)
        self.context[self.starts] = -1

    def counts(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in the marked documents."""
        marked = np.repeat(documents, self.lengths)
        return (np.bincount(self.word[marked], minlength=len(self.words)),
                np.bincount(self.pair[marked], minlength=len(self.pairs)))


def _send(bits: int):
    """For each partition, the hashes of one block that it counts, with the block's own training counts."""

    def send(table: pa.Table) -> pa.Table:
        block = Block(table.column("text").to_pylist())
        counts = block.counts(np.array(table.column("trains").to_pylist(), bool))
        bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        rows = []
        for kind, keys, count in ((0, block.words, counts[0]), (1, block.pairs, counts[1])):
            for part, (k, c) in enumerate(zip(*(np.split(x, np.searchsorted(keys, bounds)) for x in (keys, count)))):
                if len(k):
                    if kind:  # the partition number and the next bits tell pairs apart well enough
                        k = (k << np.uint64(bits)) >> np.uint64(64 - PAIR_BITS)
                        k = np.diff(k, prepend=np.uint64(0))
                    rows.append((table.column("block")[0].as_py(), part, kind, _smallest(k), _smallest(c)))
        return pa.Table.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            names=["block", "part", "kind", "keys", "counts"])

    return send


def _count(tuning_blocks: int):
    """Total counts of one partition's words or pairs, returned to each block in the order it sent them."""

    def count(table: pa.Table) -> pa.Table:
        kind, part = table.column("kind")[0].as_py(), table.column("part")[0].as_py()
        blocks = table.column("block").to_pylist()
        sent = [_numbers(k) if kind == 0 else np.cumsum(_numbers(k)) for k in table.column("keys").to_pylist()]
        own = [_numbers(c) for c in table.column("counts").to_pylist()]
        _, place = np.unique(np.concatenate(sent), return_inverse=True)
        weights = np.concatenate(own)
        total = np.bincount(place, weights).astype(np.int64)
        tuning = np.repeat(np.array(blocks) < tuning_blocks, [len(s) for s in sent])
        left = total - np.bincount(place[tuning], weights[tuning], len(total)).astype(np.int64)
        rows = [(-1, part, kind, None, None, *((int(x) for x in (
            np.count_nonzero(total), total.sum(), np.count_nonzero(left), left.sum())) if kind == 0 else (0,) * 4))]
        for block, at in zip(blocks, np.split(place, np.cumsum([len(s) for s in sent])[:-1])):
            rows.append((block, part, kind, _smallest(total[at]), _smallest(left[at]) if block < tuning_blocks else None,
                         0, 0, 0, 0))
        types = [pa.int32()] * 3 + [pa.binary()] * 2 + [pa.int64()] * 4
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=_TOTALS.names)

    return count


_TOTALS = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("block", "part", "kind")]
    + [T.StructField(n, T.BinaryType()) for n in ("total", "left")]
    + [T.StructField(n, T.LongType()) for n in ("types", "tokens", "types_left", "tokens_left")])


@dataclass(frozen=True)
class Sizes:
    """Distinct words, tokens and documents that counts were taken from."""

    types: int
    tokens: int
    documents: int


def _estimates(block: Block, totals: pa.Table, column: str, sizes: Sizes):
    """For each token: level of its context's frequency, count of the word, and the three estimates."""
    ordered = totals.sort_by([("kind", "ascending"), ("part", "ascending")])
    kinds = np.array(ordered.column("kind").to_pylist())
    counts = [_numbers(c) for c in ordered.column(column).to_pylist()]
    words = np.concatenate([c for k, c in zip(kinds, counts) if k == 0])
    pairs = np.concatenate([c for k, c in zip(kinds, counts) if k == 1])
    context = np.where(block.context < 0, sizes.documents, words[block.context])
    level = np.minimum(np.log2(context + 1).astype(np.int64), LEVELS - 1)
    word = words[block.word]
    return (level, word, pairs[block.pair] / np.maximum(context, 1), word / max(sizes.tokens, 1),
            1 / (sizes.types + 1))


def learn_weights(table: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights for each context level from rows (level, pair ratio, word ratio, count).

    Ratios are to the uniform estimate, as powers of two in steps of 1 / ``STEPS``; -1 stands for zero. A level without
    rows keeps a third for each estimate, and every level has three imagined tokens that keep its weights above zero.
    """
    weights = np.full((LEVELS, 3), 1 / 3)
    for level in np.unique(table[:, 0]) if len(table) else ():
        rows = table[table[:, 0] == level]
        ratio = np.stack([np.where(r < 0, 0.0, 2.0 ** ((r - 64 * STEPS) / STEPS)) for r in (rows[:, 1], rows[:, 2])]
                         + [np.ones(len(rows))], 1)
        for _ in range(rounds):
            mixed = ratio * weights[level]
            share = (mixed / mixed.sum(1, keepdims=True) * rows[:, 3:]).sum(0) + 1
            weights[level] = share / share.sum()
    return weights


def score_texts(df: DataFrame, trains: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, trains, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``df``.

    The rows where ``trains`` holds (null: it does not) teach the model; all are scored. Words are lower-cased in ASCII, and
    each text ends with one more token, so a null or empty text has one. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of single words with half a count added to each. Every row gets its result, also one that repeats an id.
    """
    checkpoint_root(df.sparkSession)
    value = ascii_lower(whole_text(text))
    size, rows = df.select(F.sum(F.octet_length(whole_text(text)) + 1), F.count(F.lit(1))).first()
    blocks = 10 * max(1, -(-(size or 0) // (10 * BLOCK_BYTES)))
    tuning_blocks = blocks // 10
    bits = max(1, (blocks - 1).bit_length() - 1)
    teaches = F.coalesce(trains, F.lit(False))
    hashed = F.xxhash64(F.lit(3), id, text)
    tunes = teaches & (F.pmod(hashed, F.lit(10)) == 0)
    deal = F.pmod(F.xxhash64(F.lit(4), id, text), F.lit(2**31))
    documents = df.select(
        F.col(id).alias("id"), value.cast("binary").alias("text"), teaches.alias("trains"),
        F.when(tunes, deal % tuning_blocks).otherwise(tuning_blocks + deal % (blocks - tuning_blocks)).cast("int").alias("block"))

    totals = (
        documents.groupBy("block")
        .applyInArrow(_send(bits), "block int, part int, kind int, keys binary, counts binary")
        .groupBy("part", "kind").applyInArrow(_count(tuning_blocks), _TOTALS).checkpoint()
    )
    types, tokens, types_left, tokens_left = (x or 0 for x in totals.where("block < 0").select(
        F.sum("types"), F.sum("tokens"), F.sum("types_left"), F.sum("tokens_left")).first())
    taught, tuned = (x or 0 for x in df.select(
        F.sum(teaches.cast("int")), F.sum(tunes.cast("int"))).first())
    whole, left = Sizes(types, tokens, taught), Sizes(types_left, tokens_left, taught - tuned)
    answers = totals.where("block >= 0").select("block", "part", "kind", "total", "left")

    def ratios(texts: pa.Table, counted: pa.Table) -> pa.Table:
        block = Block(texts.column("text").to_pylist())
        level, _, pair, word, uniform = _estimates(block, counted, "left", left)
        with np.errstate(divide="ignore"):
            steps = [np.where(x > 0, np.round(STEPS * np.log2(x / uniform)) + 64 * STEPS, -1) for x in (pair, word)]
        found, n = np.unique(np.stack([level, *steps], 1).astype(np.int64), axis=0, return_counts=True)
        return pa.Table.from_arrays([*map(pa.array, found.T.copy()), pa.array(n)], names=["level", "pair", "word", "n"])

    held = documents.where(F.col("block") < tuning_blocks).groupBy("block").cogroup(
        answers.where(F.col("block") < tuning_blocks).groupBy("block"))
    table = held.applyInArrow(ratios, "level bigint, pair bigint, word bigint, n bigint") \
        .groupBy("level", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights(np.array([tuple(r) for r in table], np.int64).reshape(-1, 4))

    schema = T.StructType([
        T.StructField(id, df.schema[id].dataType), T.StructField("trains", T.BooleanType()),
        *[T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")],
        *[T.StructField(n, T.DoubleType()) for n in ("base_score", "score")]])

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        block = Block(texts.column("text").to_pylist())
        level, seen, pair, word, uniform = _estimates(block, counted, "total", whole)
        mixed = weights[level]
        model = np.log10(mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] * uniform)
        base = np.log10((seen + 0.5) / (whole.tokens + 0.5 * (whole.types + 1)))
        by_text = lambda x: pa.array(np.add.reduceat(x, block.starts))
        return pa.Table.from_arrays(
            [texts.column("id"), texts.column("trains"), pa.array(block.lengths), by_text((seen > 0).astype(np.int64)),
             pa.array(np.full(len(block.lengths), whole.tokens)), by_text(base), by_text(model)], names=schema.names)

    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
